"""Schema-agnostic DataFrame operators.

- ``cleaning``: filters, projections, casts, label encoding, previews.
- ``keys``: surrogate ids, new-member detection, key lookups, resolved/rejected split.
- ``quality``: key, uniqueness, not-null, length and foreign-key rules.
- ``olap``: slice, dice, range slice, aggregates, running totals, period comparison, top-k.
"""
