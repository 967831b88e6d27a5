"""Properties over generated inputs: text survives a TSV round trip, and
merging a search sweep twice changes nothing."""

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tenderlake.operators import merge as M
from tenderlake.sources import tsv

# Text with the characters that break naive tab-separated files.
awkward_text = st.text(alphabet=st.sampled_from(list('ab \t\n\r"\\,;çÃé€\u00a0\u0301')), max_size=12)
SLOW = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.lists(st.one_of(st.none(), awkward_text), min_size=1, max_size=40))
def test_text_survives_a_tsv_round_trip(spark, values):
    rows = [(i, v) for i, v in enumerate(values)]
    path = tempfile.mkdtemp(prefix="tsv-prop-") + "/t"
    tsv.tsv_snapshot(spark.createDataFrame(rows, "k int, v string"), path)
    back = {int(r.k): r.v for r in tsv.tsv_scan(spark, path).collect()}
    assert back.keys() == {k for k, _ in rows}
    for k, v in rows:
        assert back[k] == v or (v == "" and back[k] is None)


keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d"]))


@SLOW
@given(st.lists(st.tuples(keys, st.booleans()), max_size=6, unique_by=lambda t: t[0]),
       st.lists(st.tuples(keys, st.integers(0, 9)), max_size=10))
def test_merging_twice_changes_nothing(spark, stored_rows, fresh_rows):
    stored = spark.createDataFrame([(k, "stored", f, f) for k, f in stored_rows],
                                   "numero_controle_pncp string, v string, detalhes_baixados boolean, "
                                   "documentos_baixados boolean")
    fresh = spark.createDataFrame([(k, str(v)) for k, v in fresh_rows], "numero_controle_pncp string, v string")
    one = M.first_per_group(fresh, ["numero_controle_pncp"], fresh["v"], ["v"])
    once = M.merge_keep_first(stored, one)
    twice = M.merge_keep_first(once.drop("source"), one)
    assert sorted(map(tuple, once.drop("source").collect()), key=repr) == sorted(
        map(tuple, twice.drop("source").collect()), key=repr)
    assert once.select("numero_controle_pncp").distinct().count() == once.count()
