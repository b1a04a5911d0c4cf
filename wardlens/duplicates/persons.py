"""Entity resolution for people with more than one person record."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from wardlens.functions.contacts import name_key, phone_key
from wardlens.operators.graph import sum_by_component
from wardlens.operators.sequences import KeyedSequences
from wardlens.sources.scratch import materialize


def build_identity_clusters(persons: DataFrame, patients: DataFrame) -> DataFrame:
    """Assign each person record a master id, with the person and patient record counts for that id.

    Records are linked when they share a birth date and either a name or a phone number. Links are transitive, and
    the master id is the lowest person id in the connected component.
    """
    match_keys = materialize(
        persons.filter(col("dob") != "").select(
            "person_id",
            "dob",
            name_key(col("full_name")).alias("name"),
            phone_key(col("phone")).alias("phone"),
        )
    )
    edges = KeyedSequences(match_keys, "dob", ["person_id"]).group_links(
        [{"name": col("name")}, {"phone": col("phone")}]
    )
    patient_counts = patients.groupBy("person_id").agg(count("*").alias("patients"))
    nodes = persons.join(patient_counts, "person_id", "left").select(
        col("person_id").alias("node"),
        lit(1).alias("persons"),
        coalesce("patients", lit(0)).alias("patients"),
    )
    return sum_by_component(nodes, edges, near=["dob"]).toDF(
        "person_id", "master_person_id", "person_count", "patient_count"
    )
