"""Template catalog growth and resolution: the parallel rounds equal a sequential visit."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from learnsync.operators.templates import extend_template_catalog, resolve_templates, template_candidates

CATALOG_SCHEMA = "value string, label string, pos bigint, added_at bigint"
COURSE_SCHEMA = "course_id bigint, ord bigint, code string, name string"


def sequential_additions(catalog, candidates):
    """The catalog grown by visiting candidates one by one, as a plain loop."""
    values = {v for v, _ in catalog}
    labels = {lab for _, lab in catalog}
    added = []
    for value, label, added_at in sorted(candidates, key=lambda c: c[2]):
        if value not in values and label not in labels:
            values.add(value)
            labels.add(label)
            added.append((value, label, added_at))
    return added


def test_fixture_table(spark):
    catalog = spark.createDataFrame([("OLD", "Basics", 0, -1)], CATALOG_SCHEMA)
    rows = [
        (1, 1, "22A-01", "X"),
        (2, 2, "22A-T", "X (Template)"),
        (3, 3, "23A-02", "X"),
        (4, 4, "A-T", "Y (TEMPLATE)"),
        (5, 5, "B-T", "Y (template)"),
        (6, 6, "NEW-T", "Basics (Template)"),
        (7, 7, "1C-D-t", "Z"),
        (8, 8, "ABC", "Z"),
        (9, 9, "7T", "W"),
    ]
    courses = spark.createDataFrame(rows, COURSE_SCHEMA)
    additions = extend_template_catalog(spark, template_candidates(courses), catalog)
    got_additions = {(r.value, r.label, r.added_at) for r in additions.collect()}
    assert got_additions == {("A", "X", 2), ("B", "Y", 5), ("", "W", 9)}
    resolved = {r.course_id: (r.course_template_code, r.course_template_name, r.matched)
                for r in resolve_templates(courses, catalog, additions).collect()}
    assert resolved == {
        1: ("A", None, "none"),
        2: ("A", "A", "code"),
        3: ("A", "A", "code"),
        4: ("A", "A", "code"),
        5: ("B", "B", "code"),
        6: ("OLD", "OLD", "label"),
        7: ("C-D", None, "none"),
        8: ("", None, "none"),
        9: ("", "", "code"),
    }


def test_greedy_chain_needs_rounds(spark):
    catalog = spark.createDataFrame([], CATALOG_SCHEMA)
    # (A,x) (A,y) (B,y) (B,z) (C,z): the first, third and fifth are added.
    rows = [(i, i, f"{v}-T", f"{lab} (Template)") for i, (v, lab) in enumerate(
        [("A", "x"), ("A", "y"), ("B", "y"), ("B", "z"), ("C", "z")], start=1)]
    courses = spark.createDataFrame(rows, COURSE_SCHEMA)
    additions = extend_template_catalog(spark, template_candidates(courses), catalog)
    assert sorted((r.value, r.label) for r in additions.collect()) == [("A", "x"), ("B", "y"), ("C", "z")]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    catalog=st.lists(st.tuples(st.sampled_from("ABCD"), st.sampled_from("wxyz")), max_size=3),
    candidates=st.lists(st.tuples(st.sampled_from("ABCDEF"), st.sampled_from("uvwxyz")), max_size=12),
)
def test_rounds_equal_sequential_visit(spark, catalog, candidates):
    cat_rows = [(v, lab, i, -1) for i, (v, lab) in enumerate(catalog)]
    cat_df = spark.createDataFrame(cat_rows, CATALOG_SCHEMA)
    course_rows = [(100 + i, 10 * i + 3, f"22{v}-T", f"{lab} (Template)") for i, (v, lab) in enumerate(candidates)]
    courses = spark.createDataFrame(course_rows, COURSE_SCHEMA)
    got = sorted((r.value, r.label, r.added_at) for r in extend_template_catalog(spark, template_candidates(courses), cat_df).collect())
    expected = sorted(sequential_additions([(v, lab) for v, lab, *_ in cat_rows],
                                           [(v, f"{lab}", 10 * i + 3) for i, (v, lab) in enumerate(candidates)]))
    assert got == expected
