-- The numbered and the eligible sub-parcels that reach a parcel.
SELECT n_subparcel_ids AS n_subparcels, n_uaa_subparcels FROM {{ join_audit }}
