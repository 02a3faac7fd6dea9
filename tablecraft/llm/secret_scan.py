"""Secret scanning that looks at each distinct content once per rule version.

Every version of every file or document is addressed by the SHA-256 of its
content. A ledger records which rule versions have seen which content and
what they found. A scan reads the ledger, runs only the missing pairs of
content and rule version, and appends their findings; joining the ledger back
on the address gives the findings of all places that hold the content.

Everything is built from Spark's own expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Characters of noted spans that are moved to the full list at once.
NOTE_LENGTH = 4000
LEDGER_SCHEMA = "blob string, scanned array<string>, findings array<struct<start:int,rank:int,end:int,rule:string>>"


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches are secrets when the whole match, or its group ``value``, is long enough.

    Matches are taken from left to right without overlap, before the length
    is checked. Raise ``version`` with every change of the rule.

    ``quick`` is a cheap pattern that every text with such a secret has, with
    ``{least}`` for the length. Texts without it are not searched in full.
    """

    kind: str
    pattern: str
    least: int
    value: int = 0
    version: int = 1
    quick: str = ""

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"

    @property
    def quick_test(self) -> str:
        return (self.quick or self.pattern).replace("{least}", f"{{{self.least}}}")


RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
        least=8,
        value=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=16, quick="(?=AKIA)[A-Z0-9]{least}"),
    Rule("hex", r"[0-9a-f]+", least=32, quick="[0-9a-f]{least}"),
)


def address(text: str | Column) -> Column:
    """The content address of a text; NULL counts as empty."""
    return F.sha2(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), 256)


def matches(text: Column, rule: Rule, rank: int) -> Column:
    r"""The spans of a rule's secrets in code points, as structs ``start, rank, end, rule``.

    Spark returns matched text but no positions. Each match is therefore taken
    together with the text since the previous one (``\G`` ties them), and the
    lengths add up to the positions.
    """
    tied = rf"\G(?s:.*?)({rule.pattern})"
    found = F.arrays_zip(
        *[F.regexp_extract_all(text, F.lit(tied), F.lit(g)).alias(n) for g, n in
          ((0, "stretch"), (1, "match"), (1 + rule.value, "value"))]
    )
    def walk(had: Column, m: Column) -> Column:
        end = had["at"] + F.length(m["stretch"])
        # Most matches are too short to count. The others are noted as text, which is quick to add to.
        span = F.when(F.length(m["value"]) >= rule.least, F.concat_ws(":", end - F.length(m["match"]), end)).otherwise("")
        noted = F.concat_ws(",", F.nullif(had["noted"], F.lit("")), F.nullif(span, F.lit("")))
        full = F.length(had["noted"]) > NOTE_LENGTH
        return F.struct(
            end.alias("at"),
            F.when(full, F.concat_ws(",", F.nullif(had["spans"], F.lit("")), had["noted"])).otherwise(had["spans"]).alias("spans"),
            F.when(full, span).otherwise(noted).alias("noted"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("spans"), F.lit("").alias("noted"))
    walked = F.aggregate(found, start, walk, lambda had: F.split(F.concat_ws(",", had["spans"], had["noted"]), ","))

    def bound(span: Column, at: int) -> Column:
        return F.split_part(span, F.lit(":"), F.lit(at)).cast("int")

    spans = F.transform(
        F.filter(walked, lambda s: s != ""),
        lambda s: F.struct(bound(s, 1).alias("start"), F.lit(rank).alias("rank"), bound(s, 2).alias("end"), F.lit(rule.name).alias("rule")),
    )
    return F.when(text.rlike(rule.quick_test), spans)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``; :func:`start_ledger` makes an empty one."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def start_ledger(spark: SparkSession, path: str) -> None:
    """Write an empty ledger at ``path``, where nothing may exist yet."""
    spark.createDataFrame([], LEDGER_SCHEMA).write.parquet(path)


def scan(history: DataFrame, ledger: str, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> None:
    """Run each rule over the contents of ``history`` that its version has not seen, and record the outcome.

    ``history`` has a row per version of a file or document; only ``text_col``
    is read. NULL counts as empty text. Repeated contents are scanned once.
    Running the same scan twice adds nothing.
    """
    names = F.array(*[F.lit(r.name) for r in rules])
    seen = read_ledger(history.sparkSession, ledger).select("blob", F.explode("scanned").alias("name"))
    seen = seen.groupBy("blob").agg(F.collect_set("name").alias("seen"))
    blobs = history.select(address(text_col).alias("blob"), F.coalesce(text_col, F.lit("")).alias("text"))
    todo = (
        blobs.join(seen, "blob", "left")
        .select("blob", "text", F.array_except(names, F.coalesce("seen", F.array().cast("array<string>"))).alias("scanned"))
        .where(F.size("scanned") > 0)
        .dropDuplicates(["blob"])
    )
    none = F.array().cast("array<struct<start:int,rank:int,end:int,rule:string>>")
    found = [
        F.coalesce(F.when(F.array_contains("scanned", r.name), matches(F.col("text"), r, rank)), none)
        for rank, r in enumerate(rules)
    ]
    todo.select("blob", "scanned", F.concat(*found).alias("findings")).write.mode("append").parquet(ledger)


def findings(ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``blob`` and ``findings`` of all contents in which the given rule versions found something.

    Findings are ordered by start, then by the order of ``rules``, and hold
    ``kind``, ``start`` and ``end`` (code points, end exclusive).
    """
    current = [r.name for r in rules]
    return (
        ledger.select("blob", F.filter("findings", lambda f: f["rule"].isin(current)).alias("found"))
        .where(F.size("found") > 0)
        .groupBy("blob")
        .agg(F.array_sort(F.flatten(F.collect_list("found"))).alias("found"))
        .select(
            "blob",
            F.transform(
                "found",
                lambda f: F.struct(F.substring_index(f["rule"], "@", 1).alias("kind"), f["start"].alias("start"), f["end"].alias("end")),
            ).alias("findings"),
        )
    )


def with_findings(history: DataFrame, found: DataFrame, text_col: str = "text") -> DataFrame:
    """``history`` with a column ``findings``: what was found in each row's content, an empty list for nothing."""
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    named = found.select(F.col("blob").alias("__blob"), F.col("findings").alias("__found"))
    return history.join(named, address(history[text_col]) == named["__blob"], "left").select(
        *[history[c] for c in history.columns], F.coalesce("__found", none).alias("findings")
    )


def redacted(text: str, found: str = "findings", mark: str = "[SECRET]") -> Column:
    """``text`` with each finding, or run of overlapping findings, replaced by ``mark``."""
    value = F.col(text)
    walked = F.aggregate(
        found,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda had, f: F.struct(
            F.greatest(had["at"], f["end"]).alias("at"),
            F.when(
                (f["start"] >= had["at"]),
                F.concat(had["out"], F.substring(value, had["at"] + 1, f["start"] - had["at"]), F.lit(mark)),
            ).otherwise(had["out"]).alias("out"),
        ),
        lambda had: F.concat(had["out"], F.substring(value, had["at"] + 1, F.length(value))),
    )
    return F.when(F.size(found) > 0, walked).otherwise(value)
