"""Course templates: code split, catalog growth and resolution.

The CRM keeps an option list of course templates (code -> label).  A course whose code ends in
``-T`` is a template; its code and cleaned name are added to the catalog when both are still
unseen.  The catalog grows while courses are visited in listing order, so whether a course can
be added, and what an earlier course resolves to, depends on the courses before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnsync.functions.codes import clean_template_label, split_course_code
from learnsync.operators.ranking import number_by
from learnsync.session import materialize

# Catalog entries that existed before the run carry this in ``added_at``.
EXISTING = -1

# The template property and the CRM entities whose records have it.
TEMPLATE_PROPERTY = "course_template_name"
OPTION_ENTITIES = ("courses", "enrollments")


def with_template_parts(courses: DataFrame) -> DataFrame:
    """Add ``template_code``, ``suffix``, ``is_template`` (from ``code``) and ``label`` (from ``name``)."""
    split = split_course_code(F.col("code"))
    return (
        courses.withColumn("_split", split)
        .withColumn("template_code", F.col("_split.template_code"))
        .withColumn("suffix", F.col("_split.suffix"))
        .withColumn("is_template", F.col("_split.is_template"))
        .withColumn("label", clean_template_label(F.col("name")))
        .drop("_split")
    )


def template_candidates(selected: DataFrame) -> DataFrame:
    """Selected template courses as candidate entries ``(value, label, added_at, course_id)``."""
    return with_template_parts(selected).where(F.col("is_template")).select(
        F.col("template_code").alias("value"),
        "label",
        F.col("ord").alias("added_at"),
        "course_id",
    )


def extend_template_catalog(spark: SparkSession, candidates: DataFrame, catalog: DataFrame) -> DataFrame:
    """Entries added to the catalog by visiting ``candidates`` in ascending ``added_at``.

    Sequentially, a candidate is added when neither its value nor its label is in the catalog
    so far (entries added earlier included).  That greedy visit is computed in rounds: a
    candidate whose ``added_at`` is the lowest among the remaining candidates sharing its value
    and among those sharing its label cannot be blocked by anything earlier, so it is accepted;
    every remaining candidate sharing a value or label with an accepted one is blocked; repeat
    until no candidate remains.  Each round is two windows and two anti joins over the
    remaining candidates, whose result is written and read back so that neither the plan nor
    the lineage grows with the rounds.
    """
    values = catalog.select("value").distinct()
    labels = catalog.select("label").distinct()
    remaining = candidates.join(values, "value", "left_anti").join(labels, "label", "left_anti")
    remaining = materialize(remaining.select("value", "label", "added_at", "course_id"), "template-candidates")
    left = remaining.count()
    accepted: list[DataFrame] = []
    while left:  # every round accepts at least the earliest remaining candidate
        first_of_value = F.min("added_at").over(Window.partitionBy("value"))
        first_of_label = F.min("added_at").over(Window.partitionBy("label"))
        marked = remaining.withColumn("_fv", first_of_value).withColumn("_fl", first_of_label)
        chosen = marked.where((F.col("added_at") == F.col("_fv")) & (F.col("added_at") == F.col("_fl")))
        chosen = materialize(chosen.select("value", "label", "added_at", "course_id"), "template-accepted")
        accepted.append(chosen)
        taken = chosen.count()
        if taken == left:
            break
        remaining = materialize(
            remaining.join(chosen.select("value"), "value", "left_anti").join(
                chosen.select("label"), "label", "left_anti"
            ),
            "template-candidates",
        )
        left = remaining.count()
    if not accepted:
        return remaining
    result = accepted[0]
    for frame in accepted[1:]:
        result = result.unionByName(frame)
    return result


def as_existing(catalog: DataFrame) -> DataFrame:
    """The catalog an earlier run left, every entry visible to every course."""
    return catalog.withColumn("added_at", F.lit(EXISTING).cast("bigint"))


def option_records(additions: DataFrame) -> DataFrame:
    """Outbox records that add each new template to both CRM objects that have the property."""
    return additions.select(
        F.explode(F.array(*map(F.lit, OPTION_ENTITIES))).alias("entity"),
        F.lit("add_option").alias("action"),
        F.col("value").alias("record_key"),
        F.to_json(F.struct("label", "value")).alias("payload"),
    )


def catalog_after_run(catalog: DataFrame, additions: DataFrame) -> DataFrame:
    """The catalog at the end of the run: existing entries, then additions in ``added_at`` order.

    An added entry's ``pos`` is the largest existing ``pos`` plus its rank among the additions.
    """
    top = catalog.agg(F.max("pos").alias("top")).first()["top"] or 0
    ranked = number_by(additions.select("value", "label", "added_at"), "added_at", "_rank")
    added = ranked.select("value", "label", (F.lit(top) + F.col("_rank")).alias("pos"), "added_at")
    return catalog.select("value", "label", "pos", "added_at").unionByName(added)


def resolve_templates(courses: DataFrame, catalog: DataFrame, additions: DataFrame) -> DataFrame:
    """Template code and name of each course against the catalog as it stood at that course.

    ``courses`` are selected courses with a non-NULL code (``course_id, ord, code, name``).
    Entries added at or before a course's ``ord`` are visible to it.  A code found among the
    visible values resolves to itself; otherwise a template course whose cleaned name is a
    visible label resolves to that label's value (the highest ``pos`` when several share it;
    added labels never equal existing ones, so only existing labels can be shared); otherwise
    the template name stays NULL.  The name column always holds a code, never a label.
    """
    parts = with_template_parts(courses).select("course_id", "ord", "template_code", "is_template", "label")
    entries = catalog.select("value", "label", "pos", "added_at").unionByName(
        additions.select("value", "label", F.lit(None).cast("bigint").alias("pos"), "added_at")
    )
    by_value = entries.select(F.col("value").alias("_v"), F.col("added_at").alias("_v_from"))
    by_label = entries.groupBy(F.col("label").alias("_l")).agg(
        F.max_by("value", F.coalesce("pos", F.lit(0))).alias("_l_value"),
        F.min("added_at").alias("_l_from"),
    )
    joined = parts.join(
        by_value, (F.col("template_code") == F.col("_v")) & (F.col("_v_from") <= F.col("ord")), "left"
    ).join(by_label, (F.col("label") == F.col("_l")) & (F.col("_l_from") <= F.col("ord")), "left")
    code_hit = F.col("_v").isNotNull()
    label_hit = F.col("is_template") & F.col("_l").isNotNull()
    return joined.select(
        "course_id",
        F.when(code_hit, F.col("template_code"))
        .when(label_hit, F.col("_l_value"))
        .otherwise(F.col("template_code"))
        .alias("course_template_code"),
        F.when(code_hit, F.col("template_code")).when(label_hit, F.col("_l_value")).alias("course_template_name"),
        F.when(code_hit, "code").when(label_hit, "label").otherwise("none").alias("matched"),
    )
