"""Exam slots against a plain one-by-one placement, and the rules every timetable keeps."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest

from registrar.operators import timetable
from registrar.operators.timetable import exam_timetable

SCHEMA = "semester int, student_id long, course_id long"


def placed_one_by_one(rows):
    taken, students = defaultdict(set), defaultdict(set)
    for semester, student, course in rows:
        if None not in (semester, student, course):
            taken[semester, student].add(course)
            students[semester, course].add(student)
    clashes = {key: set() for key in students}
    for (semester, _), courses in taken.items():
        for a, b in combinations(courses, 2):
            clashes[semester, a].add(b)
            clashes[semester, b].add(a)
    slots = {}
    for semester, course in sorted(clashes, key=lambda key: (-len(clashes[key]), key)):
        used = {slots.get((semester, other)) for other in clashes[semester, course]}
        slots[semester, course] = next(n for n in range(1, len(used) + 2) if n not in used)
    return {key: (len(students[key]), len(clashes[key]), slots[key]) for key in slots}, clashes


@pytest.mark.parametrize("block", [7, 1000])
def test_places_every_exam_as_early_as_it_can_be(spark, block):
    draw = random.Random(5)
    rows = [(draw.randint(1, 2), draw.randint(1, 60), int(40 * draw.random() ** 2)) for _ in range(300)]
    rows += [(1, 999, course) for course in range(25)]  # one student with very many courses
    rows += rows[:20] + [(3, 1, 5), (None, 1, 1), (1, None, 2), (1, 3, None)]
    expected, clashes = placed_one_by_one(rows)
    table = spark.createDataFrame(rows, SCHEMA)
    found = {tuple(r[:2]): tuple(r[2:]) for r in exam_timetable(table, block).collect()}
    assert found == expected
    for (semester, course), (_, _, slot) in found.items():
        others = {found[semester, other][2] for other in clashes[semester, course]}
        assert slot not in others and others >= set(range(1, slot))
    shuffled = exam_timetable(table.repartition(5, "course_id"), block).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in shuffled} == expected


def test_middle_course_has_a_slot_of_its_own(spark):
    table = spark.createDataFrame([(1, 1, 10), (1, 1, 20), (1, 2, 20), (1, 2, 30)], SCHEMA)
    slots = {r.course_id: r.slot for r in exam_timetable(table).collect()}
    assert slots[10] == slots[30] != slots[20]


def test_no_enrollments_give_no_exams(spark):
    assert exam_timetable(spark.createDataFrame([], SCHEMA)).collect() == []


def test_steps_are_cut_by_courses_and_by_clashes(spark, monkeypatch):
    steps, place = [], timetable._place_block

    def counted(spots, earlier, placed, number):
        steps.append(number)
        return place(spots, earlier, placed, number)

    monkeypatch.setattr(timetable, "_place_block", counted)
    rows = [(1, student, course) for student in range(3) for course in range(student * 10, student * 10 + 10)]
    rows += [(1, student, student) for student in range(100, 2100)]
    expected, _ = placed_one_by_one(rows)
    table = spark.createDataFrame(rows, SCHEMA)
    found = {tuple(r[:2]): tuple(r[2:]) for r in exam_timetable(table).collect()}
    assert found == expected and len(steps) == 1
    steps.clear()
    found = {tuple(r[:2]): tuple(r[2:]) for r in exam_timetable(table, most_clashes=100).collect()}
    assert found == expected and len(steps) == 3
