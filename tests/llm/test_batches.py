import pyarrow as pa

from citeweave.llm import batches


def test_worker_evicts_cache_entries_unused_by_last_task():
    load = batches.kept_while_used(lambda path: object())
    cached = load("vocabulary")
    batches.release_memory()
    assert load("vocabulary") is cached
    batches.release_memory()
    batches.release_memory()
    assert load("vocabulary") is not cached


def test_arrow_and_numpy_share_system_allocator_on_workers(spark):
    def get_allocator_name(texts):
        return pa.array([pa.default_memory_pool().backend_name] * len(texts))

    df = spark.range(1).selectExpr("'word' AS text")
    assert (
        df.select(batches.apply_text_udf(get_allocator_name, "string")).first()[0]
        == "system"
    )
