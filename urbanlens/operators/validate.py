"""Cell validation: base type, semantic type and validity labels.

Text label jobs first reduce the request table to its distinct
``(column_name, value)`` pairs with a count, going to long form with
``unpivot`` and aggregating partially on the map side.  Labels, dictionary
joins and substring searches then run once per distinct value.  Because the
joins see each value once, a value that fills a third of the table (a blank
or ``Unspecified``) costs the same as any other.  (Date labels, which depend
on the other dates of the same request, are computed per cell and counted.)

Text rules share one decision order on the stripped value:

1. a base type the rule does not allow (only TEXT, unless stated): INVALID;
2. blank or a null token: NULL;
3. the rule's test passes: VALID;
4. otherwise INVALID.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanlens.functions.text import collapse_whitespace, strip
from urbanlens.functions.types import INT, TEXT, base_type

VALID = "VALID"
INVALID = "INVALID"
NULL = "NULL"

LABEL_COLUMNS = ("column_name", "value", "base_type", "semantic_type", "validity", "n")


@dataclass(frozen=True)
class TextRule:
    """How one text column is labelled.

    Exactly one test applies: ``allowed`` (fixed upper-cased set),
    ``value_list`` (dictionary equality), ``contains_list`` (dictionary
    substring) or ``free_text`` (any text).
    """
    column: str
    semantic: str
    fallback: str = "None"
    null_tokens: tuple[str, ...] = ()
    null_tokens_any_case: bool = False
    null_substring: str | None = None
    allowed: tuple[str, ...] | None = None
    value_list: str | None = None
    contains_list: str | None = None
    free_text: bool = False
    fold_case: bool = True
    allow_int: bool = False
    semantic_when_null: bool = True
    collapse_reported: bool = False


def distinct_values(requests: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, v, n): count of each stripped value of each column."""
    stripped = requests.select(*[strip(c).alias(c) for c in columns])
    if len(columns) == 1:
        long_form = stripped.select(F.lit(columns[0]).alias("column_name"), F.col(columns[0]).alias("v"))
    else:
        long_form = stripped.unpivot([], list(columns), "column_name", "v")
    return long_form.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))


def per_column(rules: Sequence[TextRule], pick: Callable[[TextRule], Column], default: Column | None = None) -> Column:
    """A CASE over ``column_name`` giving each rule's expression."""
    expr = None
    for r in rules:
        cond = F.col("column_name") == F.lit(r.column)
        expr = F.when(cond, pick(r)) if expr is None else expr.when(cond, pick(r))
    if default is not None:
        expr = expr.otherwise(default)
    return expr


def _null_test(r: TextRule, v: Column) -> Column:
    test = v == F.lit("")
    if r.null_tokens:
        if r.null_tokens_any_case:
            test = test | F.upper(v).isin(*[t.upper() for t in r.null_tokens])
        else:
            test = test | v.isin(*r.null_tokens)
    if r.null_substring:
        test = test | v.contains(r.null_substring)
    return test


def _probe(r: TextRule, v: Column) -> Column:
    return F.upper(v) if r.fold_case else v


def mark_membership(values: DataFrame, rules: Sequence[TextRule], entries: DataFrame) -> DataFrame:
    """Add ``in_list``: the probe of the value equals an entry of its column's list.

    ``entries`` is distinct (list_name, entry), so the left join flags rows
    and never multiplies them.
    """
    list_rules = [r for r in rules if r.value_list]
    if not list_rules:
        return values.withColumn("in_list", F.lit(False))
    v = F.col("v")
    keyed = (values
             .withColumn("_list", per_column(list_rules, lambda r: F.lit(r.value_list)))
             .withColumn("_probe", per_column(list_rules, lambda r: _probe(r, v))))
    lookup = entries.select(F.col("list_name").alias("_list"), F.col("entry").alias("_probe"),
                            F.lit(True).alias("_hit"))
    return (keyed.join(lookup, ["_list", "_probe"], "left")
            .withColumn("in_list", F.coalesce(F.col("_hit"), F.lit(False)))
            .drop("_list", "_probe", "_hit"))


def mark_containment(values: DataFrame, rules: Sequence[TextRule], entries: DataFrame,
                     probe_values: DataFrame | None = None) -> DataFrame:
    """Add ``in_text``: the upper-cased value contains an entry of its list.

    A plain substring test, with no word boundaries, computed with
    equi-joins only.  Every start position of each distinct probe is keyed
    by its first one and two characters; joining those keys with the
    (prefix, length) pairs of the entries keeps only the positions where
    some entry could start, with the lengths such entries have.  The piece
    of that length at that position is then equi-joined with the entries.
    Every match starts at a position whose prefix is an entry's prefix, so
    the test is exact, and the work grows with the probe lengths, not with
    probe length times list size.  ``probe_values`` (same columns as
    ``values``, holding at least the searched columns) lets a caller derive
    the distinct probes from a narrower table.
    """
    text_rules = [r for r in rules if r.contains_list]
    if not text_rules:
        return values.withColumn("in_text", F.lit(False))
    v = F.col("v")

    def with_probe(df: DataFrame) -> DataFrame:
        return (df.withColumn("_list", per_column(text_rules, lambda r: F.lit(r.contains_list)))
                .withColumn("_probe", per_column(text_rules, lambda r: _probe(r, v))))

    keyed = with_probe(values)
    source = keyed if probe_values is None else with_probe(probe_values)
    list_names = sorted({r.contains_list for r in text_rules})
    wanted = (entries.where(F.col("list_name").isin(*list_names))
              .select(F.col("list_name").alias("_list"), "entry"))
    # Entries of one character are keyed by that character, longer ones by their first two.
    starts = wanted.select("_list", F.substring("entry", 1, 2).alias("_key"),
                           F.length("entry").alias("_len")).distinct()
    probes = source.where(F.col("_list").isNotNull()).select("_list", "_probe").distinct()
    size = F.length("_probe")
    positions = probes.select("_list", "_probe",
                              F.explode(F.sequence(F.lit(1), F.greatest(size, F.lit(1)))).alias("_at"))
    keys = positions.select("_list", "_probe", "_at",
                            F.explode(F.array(F.substring("_probe", F.col("_at"), 1),
                                              F.substring("_probe", F.col("_at"), 2))).alias("_key"))
    cuts = (keys.join(starts, ["_list", "_key"], "inner")
            .where((F.length("_key") == F.least(F.col("_len"), F.lit(2))) & (F.col("_at") + F.col("_len") - 1 <= size)))
    pieces = cuts.select("_list", "_probe", F.substring("_probe", F.col("_at"), F.col("_len")).alias("entry"))
    matched = (pieces.join(wanted, ["_list", "entry"], "left_semi")
               .select("_list", "_probe").distinct()
               .withColumn("_hit", F.lit(True)))
    return (keyed.join(matched, ["_list", "_probe"], "left")
            .withColumn("in_text", F.coalesce(F.col("_hit"), F.lit(False)))
            .drop("_list", "_probe", "_hit"))


@dataclass(frozen=True)
class LabelExprs:
    """Label expressions of one column family.

    ``semantic`` and ``value`` may read the ``validity`` column, so apply
    them after it.
    """
    validity: Column
    semantic: Column
    value: Column


def apply_labels(df: DataFrame, exprs: LabelExprs) -> DataFrame:
    return (df.withColumn("validity", exprs.validity)
            .withColumn("semantic_type", exprs.semantic)
            .withColumn("value", exprs.value)
            .select(*LABEL_COLUMNS))


def text_label_exprs(rules: Sequence[TextRule]) -> LabelExprs:
    """Labels of text-rule columns over v, base_type, in_list and in_text."""
    v = F.col("v")

    def passes(r: TextRule) -> Column:
        if r.allowed is not None:
            return F.upper(v).isin(*r.allowed)
        if r.value_list:
            return F.col("in_list")
        if r.contains_list:
            return F.col("in_text")
        return F.lit(r.free_text)

    base_ok = per_column(rules, lambda r: (F.col("base_type") == TEXT) | (F.lit(r.allow_int) & (F.col("base_type") == INT)))
    is_null = per_column(rules, lambda r: _null_test(r, v))
    ok = per_column(rules, passes)
    validity = (F.when(~base_ok, F.lit(INVALID))
                .when(is_null, F.lit(NULL))
                .when(ok, F.lit(VALID))
                .otherwise(F.lit(INVALID)))
    semantic = per_column(rules, lambda r: F.when(
        (F.col("validity") == VALID) | (F.lit(r.semantic_when_null) & (F.col("validity") == NULL)),
        F.lit(r.semantic)).otherwise(F.lit(r.fallback)))
    reported = per_column(rules, lambda r: collapse_whitespace(v) if r.collapse_reported else v)
    return LabelExprs(validity, semantic, reported)


def mark_text(values: DataFrame, rules: Sequence[TextRule], entries: DataFrame | None,
              probe_values: DataFrame | None = None) -> DataFrame:
    """Add ``in_list`` and ``in_text`` for the dictionary and substring rules."""
    if entries is None:
        return values.withColumn("in_list", F.lit(False)).withColumn("in_text", F.lit(False))
    return mark_containment(mark_membership(values, rules, entries), rules, entries, probe_values)


def label_text_values(values: DataFrame, rules: Sequence[TextRule], entries: DataFrame | None = None) -> DataFrame:
    """Labels for (column_name, v, n) rows of text-rule columns."""
    marked = mark_text(values, rules, entries).withColumn("base_type", base_type(F.col("v")))
    out = apply_labels(marked, text_label_exprs(rules))
    if any(r.collapse_reported for r in rules):
        out = (out.groupBy(*LABEL_COLUMNS[:-1]).agg(F.sum("n").alias("n")))
    return out


def label_summary(labels: DataFrame) -> DataFrame:
    """Cells per (column, base type, semantic type, validity)."""
    return labels.groupBy("column_name", "base_type", "semantic_type", "validity").agg(F.sum("n").alias("n"))


def label_marginals(labels: DataFrame) -> DataFrame:
    """Cells per base type, per semantic type and per validity of each column.

    One grouping-sets aggregation gives all three as (column_name,
    dimension, label, n).
    """
    grouped = (labels.groupingSets(
        [["column_name", "base_type"], ["column_name", "semantic_type"], ["column_name", "validity"]],
        "column_name", "base_type", "semantic_type", "validity")
        .agg(F.sum("n").alias("n"), F.grouping_id().alias("_g")))
    # grouping_id sets a bit for each grouping column left out, first column highest.
    gid = F.col("_g")
    dimension = (F.when(gid == 3, F.lit("base_type"))
                 .when(gid == 5, F.lit("semantic_type"))
                 .otherwise(F.lit("validity")))
    label = (F.when(gid == 3, F.col("base_type"))
             .when(gid == 5, F.col("semantic_type"))
             .otherwise(F.col("validity")))
    return grouped.select("column_name", dimension.alias("dimension"), label.alias("label"), F.col("n").cast("bigint"))
