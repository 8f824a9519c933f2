"""Results of the queries on stored tables, against values worked out without the library's operators."""

from __future__ import annotations

from hashlib import sha256

from ledgerline.llm import queries
from ledgerline.warehouse import Warehouse
from tests.llm.test_secret_scan import plain, texts


def test_secrets(spark, tmp_path):
    """The texts, credentials included, are made up for the test."""
    rows = dict(enumerate(texts()))
    spark.createDataFrame(list(rows.items()), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    wh = Warehouse(spark, f"{tmp_path}/warehouse")
    expected = {}
    for i, text in rows.items():
        found = plain(text)
        listed = ",".join(f"{kind}:{start}:{end}" for start, kind, end in found)
        counts = [sum(kind == k for _, kind, _ in found) for k in ("assign", "access", "hex")]
        expected[i] = (*counts, sha256(listed.encode()).hexdigest(), listed)
    # The second run finds every content in the ledger that the first has left.
    for _ in range(2):
        got = queries.secrets(spark, str(tmp_path), wh).collect()
        assert {r["doc_id"]: tuple(r)[1:] for r in got} == expected
        assert spark.read.parquet(wh.path("ledger", "secrets")).groupBy("blob", "kind").count().where("count > 1").count() == 0
