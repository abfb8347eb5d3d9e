"""The warehouse's folder follows the extracts it was built from."""

from tillstar.session import warehouse_dir


def test_new_file_in_a_folder_table_leads_to_a_new_warehouse(spark, scratch):
    table = f"{scratch}/regions.parquet"
    spark.range(3).write.parquet(table)
    before = warehouse_dir(spark, scratch)
    assert warehouse_dir(spark, scratch) == before
    assert warehouse_dir(spark, f"file://{scratch}") == warehouse_dir(spark, f"file://{scratch}/")
    spark.range(2).write.mode("append").parquet(table)
    assert warehouse_dir(spark, scratch) != before
