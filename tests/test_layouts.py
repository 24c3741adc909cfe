"""Table layouts avoid the small files problem as tables grow."""

from leafline.functions.rules import MAX_ID
from leafline.plans.layouts import species_table


def test_partition_count_per_species_is_bounded_across_full_id_range(spark, tmp_path):
    ids = spark.range(0, MAX_ID, MAX_ID // 1000)
    table = species_table(spark, tmp_path / "observations")
    table.overwrite(
        ids.selectExpr(
            "3L AS species_id", "371L AS phenophase_id", "int(id) AS observation_id"
        )
    )
    assert len(table.partitions()) == 8 and table.read().count() == ids.count()
