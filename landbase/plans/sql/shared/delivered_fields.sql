-- The properties that each layer needs, and the JSON types that they may have.
SELECT *
FROM (
    VALUES
        ('parcels', 'itemId', 'text'),
        ('parcels', 'DecNIF_num', 'integer'),
        ('parcels', 'DecNome', 'text'),
        ('parcels', 'Numero_txt', 'text'),
        ('parcels', 'Area_ha', 'number'),
        ('parcels', 'Freguesia_1', 'text'),
        ('parcels', 'Concelho_1', 'text'),
        ('subparcels', 'itemId_txt', 'text'),
        ('subparcels', 'SubParcela', 'text'),
        ('subparcels', 'OcSolo', 'text'),
        ('subparcels', 'AreaHa', 'number')
) AS fields (layer, field_name, kind)
