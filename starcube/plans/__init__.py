"""The scan-data jobs, composed from the operators.

- ``staging``: raw export to staged rows (read, exclude, drop incomplete, type, encode).
- ``dimensions``: the six dimension specifications and their incremental load.
- ``fact``: fixed-point measures and the fact rows with their resolved ids.
- ``loading``: the warehouse load (fresh, repeated, incremental, in batches) and its reconciliation.
- ``cube``: the query cube over the warehouse.
- ``reports``: the OLAP reports over the cube, with their reference SQL.
"""
