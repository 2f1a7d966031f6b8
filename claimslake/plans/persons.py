"""Customers registered under several ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimslake.operators.components import connected_ids

#: Characters that may be inserted, deleted or replaced between two spellings of a name.
MAX_EDITS = 2
PARTS = MAX_EDITS + 1


def plain(text: str) -> Column:
    """Lower case, without outer white space and with inner runs of it as one space; NULL if
    nothing is left."""
    words = F.trim(F.regexp_replace(F.lower(F.col(text)), r"(?U)\s+", " "))
    return F.when(words != "", words)


def contact_points(customers: DataFrame) -> DataFrame:
    """Every birthdate, email and phone of a customer with a name: ``customer_id``, ``name``,
    ``kind`` and ``value``."""
    email = F.when(F.col("customers_email").contains("@"), plain("customers_email"))
    phone = F.regexp_replace("phone", "[^0-9]", "")
    return (customers.filter("customer_id IS NOT NULL").select(
        "customer_id", plain("customer_name").alias("name"),
        F.explode(F.create_map(F.lit("birthdate"), F.col("birthdate").cast("string"), F.lit("email"), email,
                               F.lit("phone"), F.when(phone != "", phone))).alias("kind", "value"))
        .filter("name IS NOT NULL AND value IS NOT NULL").distinct())


def _part(length: Column, number: Column) -> tuple[Column, Column]:
    """First character and length of one of the ``PARTS`` parts of a name."""
    size = F.floor(length / PARTS).cast("int")
    return number * size + 1, F.when(number == PARTS - 1, length - number * size).otherwise(size)


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs of different names of one group that are at most ``MAX_EDITS`` edits apart, as the
    ``customer_id`` of both (``a`` and ``b``).

    Of two such names, one part of the shorter one stands unchanged in the longer one, at most
    ``MAX_EDITS`` places away. Names are joined on these parts, so no group is expanded into
    all of its pairs."""
    length, numbers = F.char_length("name"), F.sequence(F.lit(0), F.lit(PARTS - 1))

    def stored(number: Column) -> Column:
        start, size = _part(length, number)
        return F.struct(length.alias("length"), number.alias("number"), F.substring("name", start, size).alias("part"))

    def sought(other: Column, number: Column, shift: Column) -> Column:
        start, size = _part(other, number)
        inside = (start + shift >= 1) & (start + shift + size - 1 <= length)
        return F.when(inside, F.struct(other.alias("length"), number.alias("number"),
                                       F.substring("name", start + shift, size).alias("part")))

    shifts = F.sequence(F.lit(-MAX_EDITS), F.lit(MAX_EDITS))
    lengths = F.sequence(F.greatest(length - MAX_EDITS, F.lit(1)), length)
    every = F.flatten(F.transform(lengths, lambda other: F.flatten(F.transform(
        numbers, lambda number: F.transform(shifts, lambda shift: sought(other, number, shift))))))
    group = ["kind", "value"]
    shorter = names.select(*group, F.col("name").alias("short_name"), F.col("customer_id").alias("a"),
                           F.explode(F.transform(numbers, stored)).alias("key"))
    longer = names.select(*group, "name", F.col("customer_id").alias("b"),
                          F.explode(F.array_distinct(F.array_compact(every))).alias("key"))
    return (shorter.join(longer, [*group, "key"]).filter("short_name != name")
            .filter(F.levenshtein("short_name", "name", MAX_EDITS) >= 0).select("a", "b").distinct())


def customers_same_person(customers: DataFrame) -> DataFrame:
    """``person_id`` (the smallest of a person's customer ids) and the person's number of ids
    for every customer id.

    Two ids are one person's if their names are at most two edits apart and they share a
    birthdate, email or phone, or if a chain of such ids joins them. Missing values match
    nothing; equal names of one group are represented by one id each."""
    points = contact_points(customers)
    group = ["kind", "value"]
    shared = points.groupBy(*group).agg(F.min("customer_id").alias("least"), F.max("customer_id").alias("most"))
    points = points.join(shared.filter("least < most").select(*group), group)
    names = points.groupBy(*group, "name").agg(F.min("customer_id").alias("customer_id"))
    equal = points.join(names.withColumnRenamed("customer_id", "b"), [*group, "name"]).select(
        F.col("customer_id").alias("a"), "b")
    persons = connected_ids(equal.union(similar_names(names)))
    known = (customers.filter("customer_id IS NOT NULL").select("customer_id").distinct()
             .join(persons, F.col("customer_id") == F.col("id"), "left")
             .select("customer_id", F.coalesce("least", "customer_id").alias("person_id")))
    counts = known.groupBy("person_id").agg(F.count("*").alias("id_count"))
    return known.join(counts, "person_id").select("customer_id", "person_id", "id_count")
