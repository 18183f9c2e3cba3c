"""Compound parameters: signed sums of source parameters.

A rule derives a *target* parameter per station and day from its *sources*:
for instance a sum of congeners.  The rules are a small table with one row
per source (``target, source, sign, fraction, unit_source,
remove_sources``); all rules run in one pass over the resolved rows: one
broadcast join to the rule table, one aggregate keyed by
``(target, station, sample_date)``.  Every reducer is a Spark aggregate
(``sum``, ``max``, ``min_by``, ``bool_or``, small ``collect_set`` over the
few sources of a rule), so partial aggregation happens before the shuffle.

A group is *complete* when every source of its rule has at least one row
(a null result counts).  Only complete groups produce a compound row, and
for rules that remove their sources only the source rows of complete groups
are taken out.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numbers import SENTINEL
from tidemark.functions.text import strip
from tidemark.operators.joins import bounded_broadcast

GROUP_KEY = ("station", "sample_date")
RULE_TABLE_LIMIT = 10_000

RULE_SCHEMA = ("target string, source string, sign string, fraction string, "
               "unit_source string, remove_sources boolean")

# Unit-source values that mean "no unit source".
_NO_UNIT_SOURCE = (None, "", "0", 0)


@dataclass(frozen=True)
class CompoundRule:
    """One compound rule; validated on creation."""

    target: str
    sources: tuple
    signs: tuple = ()
    fractions: tuple = ()
    unit_source: object = None
    remove_sources: bool = False

    def __post_init__(self):
        sources = tuple(str(s) for s in self.sources)
        object.__setattr__(self, "sources", sources)
        object.__setattr__(self, "target", str(self.target))
        signs = tuple(self.signs) or ("+",) * len(sources)
        if len(signs) != len(sources):
            raise ValueError(f"rule {self.target}: {len(signs)} signs for {len(sources)} sources")
        bad = [s for s in signs if s not in ("+", "-")]
        if bad:
            raise ValueError(f"rule {self.target}: signs must be '+' or '-', got {bad}")
        object.__setattr__(self, "signs", signs)
        fractions = tuple(self.fractions)
        if fractions and len(fractions) != len(sources):
            raise ValueError(f"rule {self.target}: {len(fractions)} fractions for "
                             f"{len(sources)} sources")
        object.__setattr__(self, "fractions", fractions)
        if len(set(sources)) != len(sources):
            raise ValueError(f"rule {self.target}: repeated sources {sources}")
        unit = self.unit_source
        unit = None if unit in _NO_UNIT_SOURCE else str(unit)
        if unit is not None and unit not in sources:
            raise ValueError(f"rule {self.target}: unit source {unit} is not a source")
        object.__setattr__(self, "unit_source", unit)

    def rows(self):
        for i, src in enumerate(self.sources):
            frac = self.fractions[i] if self.fractions else None
            yield (self.target, src, self.signs[i], frac, self.unit_source,
                   bool(self.remove_sources))


# The reporting standard's compound parameters: two sums kept beside their
# sources, and one (6561 from 6561a and 6561b) that replaces them.  All
# sources are taken from the total fraction (EB) and added with sign '+'.
DEFAULT_RULES = (
    CompoundRule("1774", ("1283", "1629", "1630"), fractions=("EB",) * 3),
    CompoundRule("5534", ("1103", "1181", "1173", "1207"), fractions=("EB",) * 4),
    CompoundRule("6561", ("6561a", "6561b"), fractions=("EB",) * 2, remove_sources=True),
)


def rules_frame(spark: SparkSession, rules=DEFAULT_RULES) -> DataFrame:
    """The rule table: one row per (target, source)."""
    rows = [r for rule in rules for r in rule.rows()]
    return spark.createDataFrame(rows, RULE_SCHEMA)


def _rule_summary(rules: DataFrame) -> DataFrame:
    return rules.groupBy(F.col("target").alias("_r_target")).agg(
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.count_distinct("source").cast("int").alias("n_expected"),
        F.max("remove_sources").alias("remove_sources"))


def _source_rows(rows: DataFrame, rules: DataFrame, require_fraction: bool = True) -> DataFrame:
    """Rows that feed a rule, with the rule's target, sign and unit source."""
    r = bounded_broadcast(rules.select(
        F.col("target"), F.col("source").alias("_r_source"),
        F.when(F.col("sign") == "-", F.lit(-1.0)).otherwise(F.lit(1.0)).alias("_sign"),
        F.col("fraction").alias("_r_fraction"), "unit_source"), RULE_TABLE_LIMIT)
    cond = rows["parameter_id"] == r["_r_source"]
    if require_fraction:
        cond = cond & (r["_r_fraction"].isNull() | (rows["fraction"] == r["_r_fraction"]))
    return rows.join(r, cond, "inner")


def ordered_sum(value) -> Column:
    """Sum of a group's non-null values, added in ascending order; null without any.

    A sum of doubles depends on the order of its terms, and rows arrive in any
    order.  Resolved rows have one value per source, fraction and unit, so the
    list stays as short as the rule.
    """
    values = F.array_sort(F.collect_list(value))
    return F.when(F.size(values) > 0,
                  F.aggregate(values, F.lit(0.0), lambda total, v: total + v))


def _single(c, restrict=None):
    """The only distinct non-blank value of ``c`` in a group, else ''."""
    col = F.col(c)
    v = F.when(strip(col) != "", col)
    if restrict is not None:
        v = F.when(restrict, v)
    return F.when(F.min(v) == F.max(v), F.min(v)).otherwise(F.lit(""))


def _preferred_lq():
    """``<`` if any source has it, else ``=`` if any, else the first symbol seen."""
    lq = F.col("lq")
    return (F.when(F.bool_or(lq == "<"), F.lit("<"))
            .when(F.bool_or(lq == "="), F.lit("="))
            .otherwise(F.min_by(lq, F.when(lq.isNotNull(), F.col("row_seq")))))


def _with_sentinels(rows: DataFrame) -> DataFrame:
    """Rows with ``n_sentinels``: how many source rows held the missing-value code -999."""
    if "n_sentinels" in rows.columns:
        return rows
    own = F.coalesce(F.col("raw_value") == SENTINEL, F.lit(False))
    return rows.withColumn("n_sentinels", own.cast("bigint"))


def compound_groups(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Every (target, station, day) group with at least one source row.

    Columns: ``target``, ``station``, ``sample_date``, ``available`` (source
    ids present, sorted), ``missing``, ``n_available``, ``n_expected``,
    ``complete``, ``remove_sources``, ``n_rows``, the sums ``result`` and
    ``raw_sum``, worst ``quality``, preferred ``lq``, the single
    ``fraction``/``unit_id``/``source_unit``/``conversion``, and the
    distinct ``lq_list``, ``quality_list`` and ``unit_list``, and ``n_sentinels``.
    """
    src = _source_rows(_with_sentinels(rows), rules)
    unit_row = F.col("unit_source").isNull() | (F.col("parameter_id") == F.col("unit_source"))
    nb_unit = F.when(strip("source_unit") != "", F.col("source_unit"))
    grouped = src.groupBy("target", *GROUP_KEY).agg(
        F.array_sort(F.collect_set("parameter_id")).alias("available"),
        F.count(F.lit(1)).alias("n_rows"), F.sum("n_sentinels").alias("n_sentinels"),
        ordered_sum(F.col("result") * F.col("_sign")).alias("result"),
        ordered_sum(F.col("raw_value") * F.col("_sign")).alias("raw_sum"),
        F.max("quality").alias("quality"),
        _preferred_lq().alias("lq"),
        _single("fraction").alias("fraction"),
        _single("unit_id", unit_row).alias("unit_id"),
        _single("source_unit", unit_row).alias("source_unit"),
        F.when(F.min("conversion") == F.max("conversion"), F.min("conversion")).alias("conversion"),
        F.array_sort(F.collect_set("lq")).alias("lq_list"),
        F.array_sort(F.collect_set("quality")).alias("quality_list"),
        F.array_sort(F.collect_set(nb_unit)).alias("unit_list"))
    summary = F.broadcast(_rule_summary(rules))
    out = grouped.join(summary, grouped["target"] == summary["_r_target"], "inner")
    return out.select(
        "target", *GROUP_KEY, "available",
        F.array_sort(F.array_except("sources", "available")).alias("missing"),
        F.size("available").alias("n_available"), "n_expected",
        (F.size("available") == F.col("n_expected")).alias("complete"),
        "remove_sources", "n_rows", "result", "raw_sum", "quality", "lq", "fraction",
        "unit_id", "source_unit", "conversion", "lq_list", "quality_list", "unit_list",
        "n_sentinels")


def provenance(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """The source values of each complete group, so that a delivered sum can be traced.

    ``rows`` also has ``grootheid_code`` and ``hoedanigheid_code``.  Sources are taken by
    parameter and source unit.  ``results`` has one signed value for each source row with a
    result; the other lists hold distinct filled values in the order met, ``qualities``
    in ascending order.
    """
    row = F.struct(F.col("parameter_id").isNull(), "parameter_id", F.col("source_unit").isNull(),
                   "source_unit", "fraction", "row_seq", "grootheid_code", "hoedanigheid_code",
                   "unit_id", "lq", "conversion", (F.col("result") * F.col("_sign")).alias("result"))
    groups = _source_rows(rows, rules).groupBy("target", *GROUP_KEY).agg(
        F.array_sort(F.collect_list(row)).alias("s"), F.collect_set("parameter_id").alias("_ids"),
        F.array_sort(F.collect_set("quality")).alias("qualities"))
    summary = F.broadcast(_rule_summary(rules))
    complete = groups.join(summary, (groups["target"] == summary["_r_target"])
                           & (F.size("_ids") == F.col("n_expected")))

    def filled(name: str) -> Column:
        return F.array_distinct(F.filter(F.transform(f"s.{name}", strip), lambda v: v != ""))

    return complete.select(
        F.col("target").alias("parameter_id"), *GROUP_KEY,
        filled("parameter_id").alias("source_ids"),
        F.array_compact("s.result").alias("results"), filled("fraction").alias("fractions"),
        F.array_distinct(F.array_compact("s.conversion")).alias("conversions"),
        filled("source_unit").alias("source_units"), filled("grootheid_code").alias("quantities"),
        filled("hoedanigheid_code").alias("qualifiers"), filled("unit_id").alias("units"),
        filled("lq").alias("limit_symbols"), "qualities")


def compound_rows(groups: DataFrame) -> DataFrame:
    """Compound rows of the complete groups, shaped like resolved rows."""
    return groups.where("complete").select(
        F.lit(None).cast("bigint").alias("row_seq"),
        *GROUP_KEY,
        "fraction",
        F.col("target").alias("parameter_id"),
        "unit_id", "conversion", "quality",
        F.col("raw_sum").alias("raw_value"),
        "result", "lq", "source_unit", "n_sentinels",
        F.col("n_rows").alias("n_sources"))


def incomplete_groups(groups: DataFrame) -> DataFrame:
    """Groups where a rule found some but not all of its sources."""
    return groups.where(~F.col("complete")).select(
        "target", *GROUP_KEY, "available", "missing", "n_available", "n_expected", "n_rows")


def conflicts(groups: DataFrame) -> DataFrame:
    """Complete groups whose sources disagree or repeat."""
    out = groups.where("complete").select(
        "target", *GROUP_KEY, "lq_list", "quality_list", "unit_list",
        (F.col("n_rows") - F.col("n_available")).alias("extra_rows"),
        (F.size("lq_list") > 1).alias("mixed_lq"),
        (F.size("quality_list") > 1).alias("mixed_quality"),
        (F.size("unit_list") > 1).alias("mixed_unit"))
    return out.where(F.col("mixed_lq") | F.col("mixed_quality") | F.col("mixed_unit")
                     | (F.col("extra_rows") > 0))


def remove_consumed_sources(rows: DataFrame, groups: DataFrame, rules: DataFrame) -> DataFrame:
    """Drop the source rows of complete groups of rules that remove their sources.

    Sources of incomplete groups stay, and existing rows of a target are
    never touched.  Written as one anti join; AQE broadcasts the consumed
    keys when they turn out small.
    """
    removing = rules.where(F.col("remove_sources"))
    consumed = (groups.where(F.col("complete") & F.col("remove_sources"))
                .select(F.col("target").alias("_g_target"),
                        F.col("station").alias("_g_station"),
                        F.col("sample_date").alias("_g_date")))
    keys = consumed.join(bounded_broadcast(removing, RULE_TABLE_LIMIT),
                         consumed["_g_target"] == removing["target"], "inner").select(
        F.col("source").alias("_k_source"), F.col("fraction").alias("_k_fraction"),
        "_g_station", "_g_date")
    cond = ((rows["parameter_id"] == keys["_k_source"])
            & rows["station"].eqNullSafe(keys["_g_station"])
            & rows["sample_date"].eqNullSafe(keys["_g_date"])
            & (keys["_k_fraction"].isNull() | (rows["fraction"] == keys["_k_fraction"])))
    return rows.join(keys, cond, "left_anti")


def apply_compounds(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Resolved rows plus compound rows, with consumed sources removed.

    Adds a ``derived`` flag and ``n_sentinels``.  All rules read ``rows``; for rules that read
    each other's targets use ``apply_rule_layers``.
    """
    rows = _with_sentinels(rows)
    groups = compound_groups(rows, rules)
    kept = remove_consumed_sources(rows, groups, rules).withColumn("derived", F.lit(False))
    derived = compound_rows(groups).drop("n_sources").withColumn("derived", F.lit(True))
    return kept.unionByName(derived, allowMissingColumns=True)


def rule_layers(rule_list) -> list[list]:
    """Order rules so each runs after every rule whose target it reads."""
    by_target = {r.target: r for r in rule_list}
    depth: dict[str, int] = {}

    def layer(t, seen=()):
        if t in depth:
            return depth[t]
        if t in seen:
            raise ValueError(f"compound rules form a cycle through {t}")
        deps = [s for s in by_target[t].sources if s in by_target and s != t]
        depth[t] = 1 + max((layer(s, seen + (t,)) for s in deps), default=-1)
        return depth[t]

    for t in by_target:
        layer(t)
    out: list[list] = [[] for _ in range(max(depth.values(), default=-1) + 1)]
    for t, d in depth.items():
        out[d].append(by_target[t])
    return out


def rules_from_frame(rules: DataFrame) -> list[CompoundRule]:
    """Read a rule table, which is written by hand, into validated rules."""
    grouped: dict[str, list] = {}
    for r in rules.collect():
        grouped.setdefault(r["target"], []).append(r)
    out = []
    for target, rs in grouped.items():
        out.append(CompoundRule(
            target, tuple(r["source"] for r in rs),
            signs=tuple(r["sign"] or "+" for r in rs),
            fractions=tuple(r["fraction"] for r in rs) if any(r["fraction"] for r in rs) else (),
            unit_source=rs[0]["unit_source"],
            remove_sources=any(bool(r["remove_sources"]) for r in rs)))
    return out


def apply_rule_layers(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply rules layer by layer, so a rule may read another rule's target.

    Each layer sees the rows left by the previous one, its compound rows
    included.  One layer is one aggregate and one anti join.
    """
    spark = rows.sparkSession
    out = _with_sentinels(rows).withColumn("derived", F.lit(False))
    for layer in rule_layers(rules_from_frame(rules)):
        layer_rules = rules_frame(spark, layer)
        base = out.drop("derived")
        groups = compound_groups(base, layer_rules)
        kept = remove_consumed_sources(out, groups, layer_rules)
        derived = compound_rows(groups).drop("n_sources").withColumn("derived", F.lit(True))
        out = kept.unionByName(derived, allowMissingColumns=True)
    return out


def lenient_sums(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Lenient compound sums: every group with any source row, no completeness test.

    Grouped also on fraction, target unit, source unit and factor; an
    all-null sum is 0; quality becomes the sorted list of distinct codes.
    """
    src = _source_rows(rows, rules, require_fraction=False)
    lq = F.col("lq")
    keys = ["target", *GROUP_KEY, "fraction", "unit_id", "source_unit", "conversion"]
    return src.groupBy(*keys).agg(
        F.coalesce(ordered_sum(F.col("result") * F.col("_sign")), F.lit(0.0)).alias("result"),
        F.count(F.lit(1)).alias("n_sources"),
        F.array_sort(F.collect_set("quality")).alias("quality_list"),
        F.when(F.bool_or(lq == "<"), F.lit("<")).when(F.bool_or(lq == "="), F.lit("="))
        .alias("lq"),
    ).withColumnRenamed("target", "parameter_id")
