"""References between tables and records of one person, on rows made up for the tests."""

import random

import pytest

from carelake.operators.discovery import table_relationships

PEOPLE = "record_id long, first_name string, last_name string, date_of_birth date, gender string, contact_number string, email string"


def found(tables, **options):
    return {tuple(r) for r in table_relationships(tables, **options).collect()}


def test_a_reference_may_miss_one_row_in_a_hundred(spark):
    keys = spark.range(50).withColumnRenamed("id", "k")
    rows = [(i % 50,) for i in range(99)] + [(777,)]
    uses = spark.createDataFrame([*rows, (None,)], "u long")
    assert found({"keys": keys, "uses": uses}) == {("uses", "u", "keys", "k", 100, 99)}
    worse = spark.createDataFrame([*rows, (778,)], "u long")
    assert found({"keys": keys, "uses": worse}) == set()


def test_text_compares_without_case_and_types_must_agree(spark):
    codes = spark.createDataFrame([("A1", 1), ("b2", 2)], "code string, n int")
    uses = spark.createDataFrame([("a1 ", 1), ("B2", 1), ("A1", 2)], "code string, n long")
    assert found({"codes": codes, "uses": uses}) == {("uses", "code", "codes", "code", 3, 3)}
    same = spark.createDataFrame([("A1",), ("a1",)], "code string")
    assert found({"codes": same, "uses": uses.select("code")}) == set()


def test_the_key_used_most_fully_is_chosen(spark):
    uses = spark.createDataFrame([(i % 4,) for i in range(40)], "u long")
    tables = {"wide": spark.range(100), "narrow": spark.range(5), "also": spark.range(5), "uses": uses}
    assert ("uses", "u", "also", "id", 40, 40) in found(tables)


def test_a_reference_to_few_rows_of_a_table_with_one_frequent_value(spark):
    """A sample of any size finds the same."""
    keys = spark.range(3_000)
    uses = spark.createDataFrame([(7,)] * 5_000 + [(i,) for i in range(100)], "u long")
    wanted = {("uses", "u", "keys", "id", 5_100, 5_100)}
    assert found({"keys": keys, "uses": uses}, sample=30) == found({"keys": keys, "uses": uses}, sample=100_000) == wanted


def test_tables_without_rows(spark):
    none = spark.createDataFrame([], "a long, b string")
    assert found({"x": none, "y": none}) == set()


@pytest.fixture(scope="module")
def people():
    """Three hundred invented people."""
    rng = random.Random(3)
    name = lambda: "".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(2, 4))).title()
    return [(i, name(), name(), f"{rng.randint(1930, 2020)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}",
             rng.choice(["Male", "Female"]), f"555-{i:05}", f"p{i}@mail.example") for i in range(300)]
