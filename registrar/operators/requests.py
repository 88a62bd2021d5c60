"""Validated, ordered application of enrollment change requests.

A request asks to ADD, REMOVE or UPDATE (set the grade of) the enrollment of a
(student, course, semester) triple. Requests apply in ``request_id`` order; a
rejected request changes nothing and reports the first failing check:

    BAD_OP, BAD_SEMESTER, UNKNOWN_STUDENT, UNKNOWN_COURSE,
    then ALREADY_ENROLLED (ADD) or NOT_ENROLLED (REMOVE, UPDATE),
    then BAD_GRADE (UPDATE).

How the order is applied without a loop
---------------------------------------
Requests of different triples never interact, so only the order *inside* a
triple matters. After a well-formed ADD the triple is present whether or not
the ADD was accepted, and after a well-formed REMOVE it is absent; UPDATEs
never change presence. So presence before a request is decided by the last
earlier well-formed ADD/REMOVE of its triple, or by the initial state: one
"last value before" scan per triple. A second scan over the *accepted*
requests gives the generation of rows a REMOVE or UPDATE touches (the initial
rows, or the row of the last accepted ADD) and the grade those rows carry.

Skew: one triple may receive a large share of all requests (bursts of
repeated requests). The scans are therefore partitioned by (triple, chunk),
where a chunk is a range of request ids. Each chunk first receives what
happened in the earlier chunks of its triple as a small carry-in: a
per-(triple, chunk) summary, scanned by chunk (one row per chunk, not per
request), joined back. No task ever holds more than one chunk of one triple.
When all request ids of a batch fall into one chunk the carry-in is empty
and its stages are left out of the plan.

Numbering: new enrollment ids and audit ids are global running numbers; they
are assigned with ``dense_number`` (bucketed on ranges of request ids) instead of
a window over the whole table.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registrar.operators.numbering import dense_number, range_bucket
from registrar.session import materialize

TRIPLE = ["student_id", "course_id", "semester"]
OPS = ("ADD", "REMOVE", "UPDATE")
DEFAULT_CHUNK = 1 << 20

OUTCOME_COLUMNS = ("request_id", "accepted", "reason", "enrollment_id")
STATE_COLUMNS = ("enrollment_id", "student_id", "course_id", "semester", "grade")
AUDIT_COLUMNS = (
    "audit_id",
    "changed_at",
    "action",
    "enrollment_id",
    "student_id",
    "course_id",
    "semester",
    "old_grade",
    "new_grade",
)


class RequestResult:
    """Outputs of applying a batch of requests.

    ``outcomes`` and ``state`` are lazy DataFrames; ``events`` and ``audit``
    are built on first use, so callers that need no audit do not pay for it.
    """

    def __init__(
        self,
        outcomes: DataFrame,
        state: DataFrame,
        find_events: Callable[[], DataFrame],
        first_audit_id: int | Column,
        resolved: DataFrame,
    ):
        self.outcomes = outcomes
        self.state = state
        self.resolved = resolved
        self._find_events = find_events
        self._first_audit_id = first_audit_id

    @functools.cached_property
    def events(self) -> DataFrame:
        """The changed enrollment rows with the request that changed each."""
        return self._find_events()

    @functools.cached_property
    def audit(self) -> DataFrame:
        return number_audit(self.events, self._first_audit_id)


def normalized_op(op: Column) -> Column:
    return F.upper(F.trim(op))


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (resent copies are the same request), op normalized."""
    return requests.distinct().withColumn("op", normalized_op(F.col("op")))


def _grade_ok(grade: Column) -> Column:
    return grade.isNotNull() & grade.between(0, 100)


def quarantine(requests: DataFrame) -> DataFrame:
    """Requests malformed on their own, with their first problem.

    BAD_OP, MISSING_ID (student or course NULL), BAD_SEMESTER, BAD_GRADE (an
    UPDATE without a grade in 0-100). A grade on ADD or REMOVE is ignored.
    """
    req = distinct_requests(requests)
    problem = (
        F.when(F.col("op").isNull() | ~F.col("op").isin(*OPS), F.lit("BAD_OP"))
        .when(F.col("student_id").isNull() | F.col("course_id").isNull(), F.lit("MISSING_ID"))
        .when(F.col("semester").isNull() | ~F.col("semester").between(1, 4), F.lit("BAD_SEMESTER"))
        .when((F.col("op") == "UPDATE") & ~_grade_ok(F.col("grade")), F.lit("BAD_GRADE"))
    )
    return req.select("request_id", problem.alias("problem")).where(F.col("problem").isNotNull())


def _static_checks(req: DataFrame, students: DataFrame, courses: DataFrame) -> DataFrame:
    known_students = students.select("student_id").distinct().withColumn("_known_student", F.lit(True))
    known_courses = courses.select("course_id").distinct().withColumn("_known_course", F.lit(True))
    checked = req.join(known_students, "student_id", "left").join(known_courses, "course_id", "left")
    reason = (
        F.when(F.col("op").isNull() | ~F.col("op").isin(*OPS), F.lit("BAD_OP"))
        .when(F.col("semester").isNull() | ~F.col("semester").between(1, 4), F.lit("BAD_SEMESTER"))
        .when(F.col("_known_student").isNull(), F.lit("UNKNOWN_STUDENT"))
        .when(F.col("_known_course").isNull(), F.lit("UNKNOWN_COURSE"))
    )
    return checked.withColumn("static_reason", reason).drop("_known_student", "_known_course")


def _carry(summary: DataFrame, cols: list[str]) -> DataFrame:
    """For each (triple, chunk): the last non-NULL value of ``cols`` in earlier chunks."""
    earlier = Window.partitionBy(*TRIPLE).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    return summary.select(
        *TRIPLE,
        "chunk",
        *[F.last(c, ignorenulls=True).over(earlier).alias(f"carry_{c}") for c in cols],
    )


def _last_in_chunk(value: Column) -> Column:
    """Aggregate: ``value`` of the latest request of the group where it is not NULL."""
    return F.max_by(value, F.when(value.isNotNull(), F.col("request_id")))


def resolve(
    state: DataFrame,
    requests: DataFrame,
    students: DataFrame,
    courses: DataFrame,
    chunk_size: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Decide every request: one row per request_id.

    Columns: request_id, ts, op, triple, grade, accepted, reason,
    init_min_id (lowest initial id of the triple), gen_key (request_id of the
    ADD whose row the request affects; NULL for the initial rows),
    prev_op / prev_grade (the last accepted request of the triple before this
    one, giving the grade its rows carry).
    """
    req = _static_checks(distinct_requests(requests), students, courses)
    bad = req.where(F.col("static_reason").isNotNull()).select(
        "request_id",
        "ts",
        "op",
        *TRIPLE,
        "grade",
        F.lit(False).alias("accepted"),
        F.col("static_reason").alias("reason"),
        F.lit(None).cast("long").alias("init_min_id"),
        F.lit(None).cast("long").alias("gen_key"),
        F.lit(None).cast("string").alias("prev_op"),
        F.lit(None).cast(state.schema["grade"].dataType).alias("prev_grade"),
    )

    # Only triples named by the batch matter; for a batch much smaller than the
    # state the semi-join is broadcast and untouched rows never shuffle.
    touched = requests.select(*TRIPLE).where(
        F.col("student_id").isNotNull() & F.col("course_id").isNotNull() & F.col("semester").isNotNull()
    ).distinct()
    initial = (
        state.join(touched, TRIPLE, "left_semi")
        .groupBy(*TRIPLE)
        .agg(F.min("enrollment_id").alias("init_min_id"))
    )
    # The rows and their summary per chunk both use the checked requests.
    good = materialize(
        req.where(F.col("static_reason").isNull())
        .drop("static_reason")
        .join(initial, TRIPLE, "left")
        .withColumn("chunk", F.floor(F.col("request_id") / F.lit(chunk_size)).cast("long"))
    )

    def with_carry(df: DataFrame, summary: DataFrame, cols: list[str]) -> DataFrame:
        return df.join(_carry(summary, cols), [*TRIPLE, "chunk"], "left")

    # Scan 1: presence before each request.
    ar_op = F.when(F.col("op").isin("ADD", "REMOVE"), F.col("op"))
    in_chunk = (
        Window.partitionBy(*TRIPLE, "chunk").orderBy("request_id").rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_ar = F.coalesce(F.last(ar_op, ignorenulls=True).over(in_chunk), F.col("carry_ar_op"))
    present = F.when(prev_ar.isNotNull(), prev_ar == "ADD").otherwise(F.col("init_min_id").isNotNull())
    summary1 = good.groupBy(*TRIPLE, "chunk").agg(_last_in_chunk(ar_op).alias("ar_op"))
    decided = with_carry(good, summary1, ["ar_op"]).withColumn("_present", present)
    reason = (
        F.when((F.col("op") == "ADD") & F.col("_present"), F.lit("ALREADY_ENROLLED"))
        .when((F.col("op") != "ADD") & ~F.col("_present"), F.lit("NOT_ENROLLED"))
        .when((F.col("op") == "UPDATE") & ~_grade_ok(F.col("grade")), F.lit("BAD_GRADE"))
    )
    decided = (
        decided.withColumn("reason", reason)
        .withColumn("accepted", F.col("reason").isNull())
        .drop("_present", "carry_ar_op")
    )

    # Scan 2: the generation and the grade of the rows each request touches.
    acc_ar = F.when(
        F.col("accepted") & F.col("op").isin("ADD", "REMOVE"),
        F.struct(F.col("op").alias("op"), F.col("request_id").alias("request_id")),
    )
    acc_ev = F.when(F.col("accepted"), F.struct(F.col("op").alias("op"), F.col("grade").alias("grade")))
    decided = materialize(decided.withColumn("acc_ar", acc_ar).withColumn("acc_ev", acc_ev))
    summary2 = decided.groupBy(*TRIPLE, "chunk").agg(
        _last_in_chunk(F.col("acc_ar")).alias("acc_ar"),
        _last_in_chunk(F.col("acc_ev")).alias("acc_ev"),
    )
    carried = with_carry(decided, summary2, ["acc_ar", "acc_ev"])
    prev_acc_ar = F.coalesce(F.last("acc_ar", ignorenulls=True).over(in_chunk), F.col("carry_acc_ar"))
    prev_acc_ev = F.coalesce(F.last("acc_ev", ignorenulls=True).over(in_chunk), F.col("carry_acc_ev"))
    gen_key = F.when(F.col("op") == "ADD", F.col("request_id")).when(
        prev_acc_ar.getField("op") == "ADD", prev_acc_ar.getField("request_id")
    )
    resolved_good = carried.select(
        "request_id",
        "ts",
        "op",
        *TRIPLE,
        "grade",
        "accepted",
        "reason",
        "init_min_id",
        F.when(F.col("accepted"), gen_key).alias("gen_key"),
        prev_acc_ev.getField("op").alias("prev_op"),
        prev_acc_ev.getField("grade").alias("prev_grade"),
    )
    return resolved_good.unionByName(bad)


def _new_ids(resolved: DataFrame, next_id: Column) -> DataFrame:
    """(request_id, new_id) of accepted ADDs, numbered from ``next_id`` in request order."""
    adds = resolved.where(F.col("accepted") & (F.col("op") == "ADD")).select(
        "request_id", "ts", *TRIPLE
    )
    return dense_number(
        adds,
        [F.col("request_id")],
        range_bucket(adds, "request_id"),
        "new_id",
        start=next_id,
    )


def _with_new_ids(resolved: DataFrame, new_ids: DataFrame) -> DataFrame:
    """``resolved`` with ``gen_id``, the id of the added row that a request affects.

    Requests on initial rows have no key to join on, so they stay out of the join.
    """
    gen_ids = new_ids.select(F.col("request_id").alias("gen_key"), F.col("new_id").alias("gen_id"))
    on_initial = resolved.where(F.col("gen_key").isNull()).withColumn("gen_id", F.lit(None).cast("long"))
    return resolved.join(gen_ids, "gen_key").unionByName(on_initial)


def apply_requests(
    state: DataFrame,
    requests: DataFrame,
    students: DataFrame,
    courses: DataFrame,
    next_id: int | Column | None = None,
    first_audit_id: int | Column = 1,
    atomic: bool = False,
    chunk_size: int = DEFAULT_CHUNK,
    resolved: DataFrame | None = None,
) -> RequestResult:
    """Apply ``requests`` to ``state``, enrollments that may hold exact repeats.

    The new state has no repeats. New enrollments get ids from ``next_id``
    (default: highest state id + 1) in order of acceptance. The audit has one
    row per changed enrollment row, numbered from ``first_audit_id`` in request
    order, then enrollment id. With ``atomic`` any rejected request rejects the
    whole batch: the rows stay as they were, the audit is empty, and requests
    that passed their checks report BATCH_REJECTED.
    """
    state = state.select(*STATE_COLUMNS)
    if next_id is None:
        next_id = F.coalesce(state.agg(F.max("enrollment_id")).scalar(), F.lit(0)) + F.lit(1)
    elif not isinstance(next_id, Column):
        next_id = F.lit(next_id)
    if resolved is None:
        resolved = materialize(resolve(state, requests, students, courses, chunk_size))
    new_ids = materialize(_new_ids(resolved, next_id))
    numbered = _with_new_ids(resolved, new_ids)
    outcomes = numbered.select(
        "request_id",
        "accepted",
        "reason",
        F.when(F.col("accepted"), F.coalesce("gen_id", "init_min_id")).alias("enrollment_id"),
    )

    changes = resolved.where(F.col("accepted") & F.col("op").isin("REMOVE", "UPDATE"))
    last_grade = F.max_by(F.col("grade"), F.when(F.col("op") == "UPDATE", F.col("request_id")))
    removed = F.max(F.col("op") == "REMOVE")
    initial_changes = (
        changes.where(F.col("gen_key").isNull())
        .groupBy(*TRIPLE)
        .agg(removed.alias("_removed"), last_grade.alias("_grade"))
    )
    kept_initial = (
        state.distinct()
        .join(initial_changes, TRIPLE, "left")
        .where(~F.coalesce(F.col("_removed"), F.lit(False)))
        .select("enrollment_id", *TRIPLE, F.coalesce("_grade", "grade").alias("grade"))
    )
    added_changes = (
        changes.where(F.col("gen_key").isNotNull())
        .groupBy("gen_key")
        .agg(removed.alias("_removed"), last_grade.alias("_grade"))
    )
    kept_added = (
        new_ids.join(added_changes, new_ids["request_id"] == added_changes["gen_key"], "left")
        .where(~F.coalesce(F.col("_removed"), F.lit(False)))
        .select(F.col("new_id").alias("enrollment_id"), *TRIPLE, F.col("_grade").alias("grade"))
    )
    new_state = kept_initial.unionByName(kept_added)

    def events() -> DataFrame:
        return _changed_rows(state, numbered.where(F.col("accepted")), new_ids)

    if atomic:
        failures = resolved.where(~F.col("accepted")).agg(F.count(F.lit(1))).scalar()
        rejected = failures > F.lit(0)
        outcomes = outcomes.select(
            "request_id",
            F.when(rejected, F.lit(False)).otherwise(F.col("accepted")).alias("accepted"),
            F.when(rejected, F.coalesce(F.col("reason"), F.lit("BATCH_REJECTED")))
            .otherwise(F.col("reason"))
            .alias("reason"),
            F.when(rejected, F.lit(None).cast("long")).otherwise(F.col("enrollment_id")).alias("enrollment_id"),
        )
        new_state = new_state.where(~rejected).unionByName(state.distinct().where(rejected))
        unfiltered = events

        def events() -> DataFrame:
            return unfiltered().where(~rejected)

    return RequestResult(outcomes, new_state, events, first_audit_id, resolved)


def _changed_rows(state: DataFrame, accepted: DataFrame, new_ids: DataFrame) -> DataFrame:
    """One row per enrollment row that a request inserted, deleted or updated.

    ``added`` tells rows that a request inserted from initial ones.
    """
    grade_type = state.schema["grade"].dataType
    null_grade = F.lit(None).cast(grade_type)

    inserts = new_ids.select(
        "request_id",
        F.col("ts").alias("changed_at"),
        F.lit("INSERT").alias("action"),
        F.col("new_id").alias("enrollment_id"),
        *TRIPLE,
        null_grade.alias("old_grade"),
        null_grade.alias("new_grade"),
    )

    changes = accepted.where(F.col("op").isin("REMOVE", "UPDATE"))
    action = F.when(F.col("op") == "REMOVE", F.lit("DELETE")).otherwise(F.lit("UPDATE"))
    new_grade = F.when(F.col("op") == "UPDATE", F.col("grade")).otherwise(null_grade)

    # Rows added by an accepted ADD: one row, whose grade is the last accepted
    # UPDATE's since that ADD, else NULL.
    on_added = changes.where(F.col("gen_key").isNotNull()).select(
        "request_id",
        F.col("ts").alias("changed_at"),
        action.alias("action"),
        F.col("gen_id").alias("enrollment_id"),
        *TRIPLE,
        F.when(F.col("prev_op") == "UPDATE", F.col("prev_grade")).otherwise(null_grade).alias("old_grade"),
        new_grade.alias("new_grade"),
    )

    # Initial rows: every row of the triple. Before the first accepted UPDATE
    # each row has its own grade; after it all share that UPDATE's grade, and
    # an UPDATE to the same grade touches nothing, so it is not joined at all.
    on_initial = changes.where(
        F.col("gen_key").isNull()
        & (
            (F.col("op") == "REMOVE")
            | F.col("prev_op").isNull()
            | ~F.col("prev_grade").eqNullSafe(F.col("grade"))
        )
    )
    rows = state.select("enrollment_id", *TRIPLE, F.col("grade").alias("_own_grade"))
    # Exact repeats of an initial row are one row.
    initial_rows = on_initial.join(rows, TRIPLE).dropDuplicates(["request_id", "enrollment_id"]).select(
        "request_id",
        F.col("ts").alias("changed_at"),
        action.alias("action"),
        "enrollment_id",
        *TRIPLE,
        F.when(F.col("prev_op") == "UPDATE", F.col("prev_grade")).otherwise(F.col("_own_grade")).alias("old_grade"),
        new_grade.alias("new_grade"),
    )

    # Several uses read these rows, and they come from a join with the whole
    # state, so they are computed once.
    return materialize(
        inserts.unionByName(on_added)
        .withColumn("added", F.lit(True))
        .unionByName(initial_rows.withColumn("added", F.lit(False)))
        .where((F.col("action") != "UPDATE") | ~F.col("old_grade").eqNullSafe(F.col("new_grade")))
    )


def number_audit(events: DataFrame, first_audit_id: int | Column = 1) -> DataFrame:
    """The audit journal: changed rows numbered in request order, then enrollment id."""
    start = first_audit_id if isinstance(first_audit_id, Column) else F.lit(first_audit_id)
    numbered = dense_number(
        events,
        [F.col("request_id"), F.col("enrollment_id")],
        range_bucket(events, "request_id"),
        "audit_id",
        start=start,
    )
    return numbered.select(*AUDIT_COLUMNS)


def latest_audit(events: DataFrame, n: int) -> DataFrame:
    """The last ``n`` rows of the audit journal, newest first.

    Only these rows are sorted and numbered, downwards from the number of all.
    """
    order = [F.col("request_id").desc(), F.col("enrollment_id").desc()]
    total = events.agg(F.count(F.lit(1))).scalar()
    place = F.row_number().over(Window.orderBy(*order))
    latest = events.orderBy(*order).limit(n).withColumn("audit_id", (total - place + 1).cast("long"))
    return latest.select(*AUDIT_COLUMNS).orderBy(F.col("audit_id").desc())


def outcome_summary(resolved: DataFrame) -> DataFrame:
    """Request counts by normalized op, acceptance and reason."""
    return resolved.groupBy("op", "accepted", "reason").agg(F.count(F.lit(1)).alias("requests"))


def audit_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows inserted, deleted or updated between two states, keyed by enrollment_id.

    A row whose triple changed is logged as a DELETE and an INSERT; a grade
    change (NULL versus a value included) as an UPDATE; unchanged rows not at all.
    """
    no_grade = F.lit(None).cast(before.schema["grade"].dataType)
    rows = [side.select("enrollment_id", F.struct(*TRIPLE, "grade").alias(name)) for side, name in ((before, "b"), (after, "a"))]
    joined = rows[0].join(rows[1], "enrollment_id", "full_outer")

    def change(action: str, side: str, old: Column, new: Column) -> Column:
        triple = [F.col(f"{side}.{c}").alias(c) for c in TRIPLE]
        return F.struct(F.lit(action).alias("action"), *triple, old.alias("old_grade"), new.alias("new_grade"))

    deleted = change("DELETE", "b", F.col("b.grade"), no_grade)
    inserted = change("INSERT", "a", no_grade, F.col("a.grade"))
    updated = change("UPDATE", "a", F.col("b.grade"), F.col("a.grade"))
    same_triple = F.struct(*[F.col(f"b.{c}") for c in TRIPLE]).eqNullSafe(F.struct(*[F.col(f"a.{c}") for c in TRIPLE]))
    changes = (
        F.when(F.col("b").isNull(), F.array(inserted))
        .when(F.col("a").isNull(), F.array(deleted))
        .when(~same_triple, F.array(deleted, inserted))
        .when(~F.col("b.grade").eqNullSafe(F.col("a.grade")), F.array(updated))
    )
    found = joined.select("enrollment_id", F.explode(changes).alias("change"))
    return found.select("change.action", "enrollment_id", *[f"change.{c}" for c in (*TRIPLE, "old_grade", "new_grade")])


def rebuild_state(initial: DataFrame, audit: DataFrame) -> DataFrame:
    """Replay an audit journal onto the initial state.

    The last audit row of each enrollment id decides it: DELETE removes it,
    INSERT or UPDATE leaves it with that row's triple and new grade. Ids never
    audited keep their initial row.
    """
    last = audit.groupBy("enrollment_id").agg(
        F.max_by(F.struct("action", *TRIPLE, "new_grade"), F.col("audit_id")).alias("_last")
    )
    untouched = initial.select(*STATE_COLUMNS).join(last.select("enrollment_id"), "enrollment_id", "left_anti")
    surviving = last.where(F.col("_last.action") != "DELETE").select(
        "enrollment_id", *[F.col(f"_last.{c}").alias(c) for c in TRIPLE], F.col("_last.new_grade").alias("grade")
    )
    return untouched.unionByName(surviving)
