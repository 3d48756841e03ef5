"""Entity resolution for students who re-registered under a new id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from lessonledger.functions.text import plain_name
from lessonledger.operators.components import connected_components
from lessonledger.operators.joins import spread_join
from lessonledger.sources.scratch import materialize


def resolve_student_identities(students: DataFrame, lessons: DataFrame) -> DataFrame:
    """Group student ids into connected components linked by shared normalized names.

    ``group_id`` is the minimum id in the component. Ids sharing a name are linked to their minimum
    id rather than pairwise, so a common name adds only one edge per id.
    """
    name_cols = ["student_id", "student_name"]
    raw_names = (
        students.select(*name_cols)
        .union(lessons.select(*name_cols))
        .dropna(subset="student_id")
    )
    names = materialize(
        raw_names.distinct().select(
            "student_id", plain_name(col("student_name")).alias("name")
        ),
        "names",
    )
    named_ids = names.dropna(subset="name")
    shared_names = (
        named_ids.groupBy("name")
        .agg(
            F.min("student_id").alias("least_id"),
            F.max("student_id").alias("greatest_id"),
        )
        .filter(col("least_id") < col("greatest_id"))
        .drop("greatest_id")
    )
    edges = spread_join(named_ids, shared_names, ["name"], "student_id").select(
        "student_id", "least_id"
    )
    components = connected_components(edges).toDF("student_id", "group_id")

    group_sizes = components.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    grouped = spread_join(
        components, group_sizes, ["group_id"], "student_id"
    ).unionByName(group_sizes.withColumn("student_id", col("group_id")))
    return (
        names.select("student_id")
        .distinct()
        .join(grouped, "student_id", "left")
        .withColumn("group_id", coalesce("group_id", "student_id"))
        .fillna({"group_size": 1})
    )
