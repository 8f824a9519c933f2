"""Secret scans against Python's own matching. All credentials here are made up for the test."""

from __future__ import annotations

import random
import re
from dataclasses import replace

from pyspark.sql import functions as F

from ledgerline.llm import secret_scan
from ledgerline.llm.secret_scan import RULES, findings_by_row, redacted, scan_unseen

# Kind, pattern, tested group and least length, as the base rules are stated.
STATED = (
    ("assign", r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
)


def plain(text: str | None) -> list[tuple[int, str, int]]:
    found = [(m.start(), rank, kind, m.end()) for rank, (kind, pattern, group, least) in enumerate(STATED)
             for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return [(start, kind, end) for start, _, kind, end in sorted(found)]


def texts() -> list[str | None]:
    draw = random.Random(8)
    parts = ["password", "Token", "API_KEY", "apikey", "secret", "passwd", '"', "'", " ", "  ", ":", "=", "AKIA", "AKIAZ",
             "ABCDEFGHIJKLMN", "0123456789abcdef", "deadbeef", "x/y+z=.-_12", "\n", "é", "🙂", "ſecret", "toKen", ";", "Q9"]
    made = ["".join(draw.choices(parts, k=draw.randint(1, 25))) for _ in range(400)]
    return made + made[:20] + [None, "", "plain words", "🙂" * 40 + " token=abcdefghijkl", "a" * 300_000]


def docs(spark, rows):
    schema = "doc_id int, text string, blob string, kind string, findings int"
    return spark.createDataFrame([(i, t, "x", "y", 0) for i, t in enumerate(rows)], schema)


def spans(rows) -> dict[int, list[tuple]]:
    return {r["doc_id"]: [(f["start"], f["kind"], f["end"]) for f in r["found"]] for r in rows}


def test_equals_plain_matching(spark):
    rows = texts()
    table = docs(spark, rows).drop("findings")
    found = findings_by_row(table, scan_unseen(table)).withColumnRenamed("findings", "found").collect()
    assert spans(found) == {i: plain(t) for i, t in enumerate(rows)}


def test_ledger_scans_only_what_is_new(spark):
    old = docs(spark, ["token=abcdefghijkl", "nothing", "nothing"]).drop("findings")
    ledger = scan_unseen(old)
    assert ledger.count() == 2 * len(RULES)
    assert scan_unseen(old, ledger).count() == 0
    more = old.unionByName(docs(spark, ["new 0123456789abcdef"]).drop("findings"))
    assert scan_unseen(more, ledger).select("blob").distinct().count() == 1
    changed = (*RULES[:2], replace(RULES[2], pattern="[0-9a-f]{8,}", version=2))
    again = scan_unseen(old, ledger, changed)
    assert {(r["kind"], r["version"]) for r in again.collect()} == {("hex", 2)}
    both = findings_by_row(more, ledger.unionByName(scan_unseen(more, ledger, changed)), changed)
    assert both.where("size(findings) > 0").count() == 2


def test_known_rules_are_not_evaluated_again(spark, monkeypatch):
    table = docs(spark, ["token=abcdefghijkl 0123456789abcdef"]).drop("findings")
    ledger = scan_unseen(table).checkpoint()
    plain_matches = secret_scan._matches

    def only_new(rule):
        found = plain_matches(rule)
        return found if rule.version == 9 else F.when(F.raise_error(F.lit(rule.kind)).isNull(), found)

    monkeypatch.setattr(secret_scan, "_matches", only_new)
    changed = (*RULES[:2], replace(RULES[2], version=9), RULES[3])
    assert [(r["kind"], len(r["spans"])) for r in scan_unseen(table, ledger, changed).collect()] == [("hex", 1)]


def test_second_run_scans_only_new_contents(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "ledger")
    old = docs(spark, ["token=abcdefghijkl", "nothing", "nothing", None])
    assert secret_scan.scan_into(path, old).count() == 3 * len(RULES)
    more = old.unionByName(docs(spark, ["new 0123456789abcdef"]))
    plain_matches = secret_scan._matches

    def only_new(rule):
        return F.when(~F.startswith("text", F.lit("new")), F.raise_error("text")).otherwise(plain_matches(rule))

    monkeypatch.setattr(secret_scan, "_matches", only_new)
    ledger = secret_scan.scan_into(path, more)
    assert ledger.count() == 4 * len(RULES)
    # Two runs at a time may record the same.
    found = findings_by_row(more, ledger.unionByName(ledger)).withColumnRenamed("findings", "found").collect()
    assert sorted(len(r["found"]) for r in found) == [0, 0, 0, 1, 1]
    assert findings_by_row(more, ledger).columns == more.columns


def test_redaction_replaces_overlaps_once(spark):
    table = docs(spark, ["é secret = 0123456789abcdef; end", "AKIA" + "Z" * 16, None, "clean"]).drop("findings")
    found = findings_by_row(table, scan_unseen(table)).select("doc_id", redacted("text", "findings").alias("text"))
    assert [r["text"] for r in found.orderBy("doc_id").collect()] == ["é [SECRET]; end", "[SECRET]", None, "clean"]


def test_private_keys_go_whole(spark):
    lines = ["MIIB" + "q7/+" * 15] * 3 + ["Zm9v"]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    body = "\n".join(lines)
    expected = {
        f"a\n{begin}\n{body}\n{end}\nb": "a\n[SECRET]\nb",
        f"{begin}\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00\n\n{body}\n{end} b": "[SECRET] b",
        f"{begin}\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00\n\n{body}\nThe end.": "[SECRET]\nThe end.",
        '{"key": "' + "\\n".join([begin, *lines, end]) + '\\n"}': '{"key": "[SECRET]\\n"}',
        '{"key": "' + "\\n".join([begin, *lines]) + '"}': '{"key": "[SECRET]"}',
        f"a {begin}\r\n" + "\r\n".join(lines): "a [SECRET]",
        f"{begin} starts a key.\n{begin}\n{body}\n{end}": "[SECRET] starts a key.\n[SECRET]",
        f"{begin}\n" + "\n".join(lines[:1] * 20_000) + f"\n{end}.": "[SECRET].",
        f"{begin}\n" + "- x\n" * 50_000: "[SECRET]\n" + "- x\n" * 50_000,
    }
    table = docs(spark, list(expected)).drop("findings")
    found = findings_by_row(table, scan_unseen(table)).select("doc_id", redacted("text", "findings").alias("text"))
    assert [r["text"] for r in found.orderBy("doc_id").collect()] == list(expected.values())


def test_no_contents(spark):
    none = docs(spark, ["x"]).drop("findings").where(F.lit(False))
    assert scan_unseen(none).count() == 0
    assert findings_by_row(none, scan_unseen(none)).count() == 0
