"""Finding secrets in every version of every file, scanning each content once.

Contents are addressed by their SHA-256. A ledger records which rule version
has scanned which content and what it found, an empty list included. A scan
looks only at pairs of content and rule version that the ledger lacks; findings
are then joined back to all rows that hold the content. Copies, renamed files
and reverted versions cost a hash, and a changed rule scans again alone.
``scan_into`` keeps the ledger as a table from one run to the next.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.operators.sinks import append, ensure_table


@dataclass(frozen=True)
class Rule:
    """A regular expression; matches whose ``group`` is shorter than ``least`` characters are dropped.

    ``hint`` is a simpler pattern that every text with a match also matches.
    ``version`` must change with the other fields.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    hint: str | None = None
    version: int = 1


KEY_BEGINS = "-----BEGIN [A-Z ]*PRIVATE KEY-----"
# What may stand between two lines of a key: white space, written line ends, quotes and marks of comments.
KEY_GAP = r"""(?:\\[nrt]|[\s\\"'>#*|,;])"""
# Up to the key's end line, or without one as far as lines of Base64 follow. Possessive, so long texts need no deep stack.
KEY_BODY = (
    r"(?:[^-]*+(?:-(?!----(?:BEGIN|END) )[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{KEY_GAP}*+(?:Proc-Type|DEK-Info): [^\r\n\\]*+)*+(?:{KEY_GAP}*+[A-Za-z0-9+/]{{16,}}+=*+)++"
    rf"(?:{KEY_GAP}*+[A-Za-z0-9+/]++(?:=++|(?=[\r\n\\\"']|\z)))?+)?+")

# Where a shorter match would only be a part of the same run, the pattern itself asks for the length.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12,
         hint=r"""[dtnyDTNY]["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12}"""),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", KEY_BEGINS + KEY_BODY, hint=KEY_BEGINS, version=2),
)

LEDGER = "blob string, kind string, version int, spans array<struct<start:int,end:int>>"


def blob_of(text: Column | str) -> Column:
    """The address of a content; NULL has that of the empty text."""
    return F.sha2(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), 256)


def _matches(rule: Rule) -> Column:
    """Lengths of the text before each match, of the match and of its tested group."""
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all("text", pattern, F.lit(0))
    tested = F.regexp_extract_all("text", pattern, F.lit(rule.group))
    lengths = F.arrays_zip(
        F.transform(F.split("text", rule.pattern, -1), F.char_length).alias("gap"),
        F.transform(whole, F.char_length).alias("size"), F.transform(tested, F.char_length).alias("tested"))
    # Most texts hold nothing: one search tells, and only the others are cut.
    return F.when(F.regexp_like("text", F.lit(rule.hint or rule.pattern)), lengths)


def scan_unseen(contents: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES,
                text_col: str = "text") -> DataFrame:
    """New ledger rows for every pair of content and rule version that ``ledger`` lacks.

    Spans count characters from 0, ends are exclusive, matches of one rule
    don't overlap. Append the result to the ledger.
    """
    texts = contents.select(blob_of(F.col(text_col).cast("string")).alias("blob"),
                            F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    current = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])
    if ledger is None:
        texts = texts.withColumn("unseen", current)
    else:
        known = ledger.groupBy("blob").agg(F.collect_set(F.struct("kind", "version")).alias("known"))
        unseen = F.when(F.col("known").isNull(), current).otherwise(F.array_except(current, "known"))
        texts = texts.join(known, "blob", "left").select("blob", "text", unseen.alias("unseen")).where(F.size("unseen") > 0)
    pairs = texts.select("blob", "unseen").distinct().select("blob", F.inline("unseen"))
    # Copies collapse here, on the map side first.
    once = texts.groupBy("blob", "text", "unseen").agg(F.count("*").alias("copies"))

    def matches(rule: Rule) -> Column:
        return _matches(rule) if ledger is None else F.when(F.array_contains("unseen.kind", rule.kind), _matches(rule))

    found = once.select("blob", F.explode(F.array(*[
        F.struct(F.lit(r.kind).alias("kind"), F.lit(r.least).alias("least"), matches(r).alias("matches")) for r in rules
    ])).alias("rule")).where("rule.matches IS NOT NULL").select(
        "blob", "rule.kind", "rule.least", F.posexplode("rule.matches").alias("n", "match"))
    so_far = Window.partitionBy("blob", "kind").orderBy("n")
    end = F.sum(F.col("match.gap") + F.coalesce("match.size", F.lit(0))).over(so_far).cast("int")
    spans = found.withColumn("end", end).where("match.tested >= least").groupBy("blob", "kind").agg(
        F.sort_array(F.collect_list(F.struct((F.col("end") - F.col("match.size")).alias("start"), "end"))).alias("spans"))
    empty = F.array().cast("array<struct<start:int,end:int>>")
    return pairs.join(spans, ["blob", "kind"], "left").select("blob", "kind", "version", F.coalesce("spans", empty).alias("spans"))


def scan_into(path: str, contents: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """Scans what the ledger at ``path`` lacks, appends it there and returns the whole ledger.

    The table is created if there is none. A run that fails leaves it as it was.
    """
    spark = contents.sparkSession
    stored = lambda: spark.read.schema(LEDGER).parquet(path)
    ensure_table(spark, path, LEDGER)
    append(scan_unseen(contents, stored(), rules, text_col), path)
    return stored()


def findings_by_row(contents: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES,
                    text_col: str = "text") -> DataFrame:
    """``contents`` with ``findings``: (start, kind, end) by start, then in the order of the rules.

    Uses the ledger's rows of the rules' current versions; what two runs at a
    time have both recorded counts once. A column ``findings`` is replaced.
    """
    order = F.create_map(*[F.lit(x) for k, r in enumerate(rules) for x in (r.kind, k)])
    current = reduce(or_, [(F.col("kind") == r.kind) & (F.col("version") == r.version) for r in rules])
    rows = ledger.where((F.size("spans") > 0) & current)
    each = rows.select("blob", "kind", F.inline("spans"))
    found = each.groupBy("blob").agg(F.sort_array(F.collect_set(F.struct(
        "start", order[F.col("kind")].alias("rank"), "kind", "end"))).alias("findings"))
    # A column of its own, under a name that no other has, so that texts nobody reads stay out of the join.
    key = "blob".ljust(1 + max(map(len, contents.columns)), "_")
    left = contents.withColumn(key, blob_of(F.col(text_col).cast("string")))
    joined = left.join(found, left[key] == found["blob"], "left")
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    return joined.select(*[left[f"`{c}`"] for c in contents.columns if c.lower() != "findings"], F.coalesce(found["findings"], none).alias("findings"))


def redacted(text: Column | str, findings: Column | str, mark: str = "[SECRET]") -> Column:
    """The text with every found span, or overlapping spans together, replaced by ``mark``."""
    text = F.col(text) if isinstance(text, str) else text
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.when(span["start"] < done["at"], F.struct(
            done["out"].alias("out"), F.greatest(done["at"], span["end"]).alias("at"))
        ).otherwise(F.struct(F.concat(done["out"], gap, F.lit(mark)).alias("out"), span["end"].alias("at")))

    rest = F.aggregate(findings, start, step, lambda done: F.concat(
        done["out"], F.substring(text, done["at"] + 1, F.char_length(text))))
    return F.when(F.size(findings) > 0, rest).otherwise(text)
