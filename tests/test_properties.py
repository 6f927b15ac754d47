"""Properties over generated tables: masking and key-range splits never lose or change rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakeload.operators.masking import mask_columns
from lakeload.sources.base import SplitSpec
from tests.helpers import multiset

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

rows_strategy = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(-10**12, 10**12)),
        st.one_of(st.none(), st.text(max_size=6)),
        st.one_of(st.none(), st.booleans()),
        st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=32)),
    ),
    max_size=25,
)
SCHEMA = "k bigint, s string, b boolean, d double"


@SLOW
@given(rows=rows_strategy, masked=st.sets(st.sampled_from(["k", "s", "b", "d"]), min_size=1))
def test_masking_keeps_rows_and_other_columns(spark, rows, masked):
    df = spark.createDataFrame(rows, SCHEMA)
    tokens = {c: "masked" for c in masked}
    out = mask_columns(df, tokens)
    assert out.columns == df.columns
    got = out.collect()
    assert len(got) == len(rows)
    kept = [c for c in df.columns if c not in masked]
    assert multiset(out.select(*kept).collect()) == multiset(df.select(*kept).collect())
    assert all(r[c] == "masked" for r in got for c in masked)
    assert mask_columns(out, tokens).collect() == got


@SLOW
@given(
    keys=st.lists(st.one_of(st.none(), st.integers(-1000, 1000)), max_size=40),
    lower=st.integers(-500, 500),
    span=st.integers(0, 600),
    pieces=st.integers(1, 12),
)
def test_split_predicates_take_every_row_once(spark, keys, lower, span, pieces):
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    split = SplitSpec("k", lower, lower + span, pieces)
    taken = [df.where(p).collect() for p in split.predicates()]
    assert len(taken) == pieces
    assert multiset(r for part in taken for r in part) == multiset(df.collect())
