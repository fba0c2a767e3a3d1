import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from citeweave.llm.queries import VOCABULARY_FILE
from citeweave.llm.tables import SCHEMAS
from citeweave.llm.tokens import resolve_vocabulary_path
from citeweave.runtime.workspace import materialize
from citeweave.sources.tables import create_local_df
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, decode_token_ids

BENCHMARK_TEXT = generate_text(900, 20)

# The toxic term and the email address are synthetic. Document 101 is retained because its
# near-duplicate, document 100, is dropped as toxic before deduplication.
TEXTS = {
    i: generate_text(i + 10, 60) + (" You snorgle." if i < 12 else "")
    for i in range(100)
} | {
    100: generate_text(901, 3_000) + " Snorgle.",
    101: generate_text(901, 3_000),
    102: generate_text(901, 3_000) + " Again.",
    103: f"{generate_text(902, 50)} {BENCHMARK_TEXT}",
    104: f"{generate_text(903, 50)} Write to someone@mail.test soon.",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": [(i, text, "en", "test", len(text)) for i, text in TEXTS.items()],
        "labels": [(i, 1, int(i < 12)) for i in range(100)],
        "benchmark": [(1, BENCHMARK_TEXT)],
    }
    for name, rows in tables.items():
        create_local_df(spark, rows, SCHEMAS[name]).write.parquet(
            f"{path}/{name}.parquet"
        )
    return str(path)


def test_each_stage_is_applied_to_previous_stage_output(spark, folder):
    token_ids_by_doc = {}
    for segment in sorted(corpus_pipeline.run(spark, folder).collect()):
        token_ids_by_doc.setdefault(segment.doc_id, []).extend(
            decode_token_ids(segment.ids)
        )
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(VOCABULARY_FILE))
    retained_ids = [*range(12, 100), 101, 104]
    expected_texts = {
        i: TEXTS[i].replace("someone@mail.test", "<EMAIL>") for i in retained_ids
    }
    assert token_ids_by_doc == {
        i: [*tokenizer.encode(text).ids, 1] for i, text in expected_texts.items()
    }


# Deduplication drops four rows: two blank texts and the second row of each of two duplicate IDs.
@pytest.mark.parametrize(
    ("rows", "survivors"), [(EDGE_CASE_ROWS, len(EDGE_CASE_ROWS) - 4), ([], 0)]
)
def test_stages_handle_edge_case_rows_and_preserve_extra_columns(
    spark, folder, rows, survivors
):
    null_columns = {"lang": F.expr("string(NULL)"), "n_chars": F.expr("bigint(NULL)")}
    input_df = docs_df = documents(spark, rows).withColumns(null_columns)
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
    assert docs_df.filter("score = 'extra' AND spans = 'extra'").count() == survivors
    assert pack(spark, docs_df, folder).filter("start = 0").count() == survivors
