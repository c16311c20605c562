"""DataFrame-to-DataFrame transformations. None of them reads a source or publishes output.

Baseline          conform, geometry, surface, seats, export
Data quality      diagnostics, deliveries, sketches
Integration       integration, identity
Reporting         territory, density, clusters, land_use, sampling, routes
Change tracking   editions, edits, lineage
Geometry          overlay, outlines, blocks, parishes
Environment       groundwater, livestock

Domain-independent utilities used by the modules above:

Skew handling     skew, ordering, tiling
Spatial joins     boxes, cubes, nearest, surroundings
Graphs and text   components, similar_text
"""
