"""DataFrame operators: the steps of a load and the building blocks of the analytic queries.

- ``columns``: keep an ordered allow-list or drop columns, matching names without case.
- ``masking``: replace listed columns by constant tokens, failing closed on unknown columns.
- ``pseudonyms``: replace keys by keyed hashes that still join.
- ``audit``: the run timestamp and the three audit columns.
- ``sink``: the lake layout ``<root>/<area>/<table>`` and snapshot overwrite.
- ``components``: connected components by large-star/small-star rounds.
- ``skew``: hot-key split joins and salting for keys that hold a large share of rows.
"""
