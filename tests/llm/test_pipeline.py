"""End-to-end pipeline tests on a corpus with injected data quality issues."""

from collections import Counter

import corpus_pipeline
from tests.llm import corpus
from tests.support import list_data_files
from tierwise.llm.queries import WORD_BPE


def test_stage_outputs_are_correct_and_rerun_is_noop(spark, tmp_path):
    clean = [
        (i, corpus.generate_text(i, 150), "big" if i < 30 else None) for i in range(36)
    ]
    with_boilerplate = [
        (i, f"Seen {i} times so far\n{text}", source) for i, text, source in clean[:8]
    ]
    low_quality = [
        (100 + i, text, "big") for i, text in enumerate(corpus.EDGE_CASE_TEXTS)
    ]
    duplicates = [(200 + i, clean[10][1], "big") for i in range(6)] + [clean[11]]
    duplicates += [(300, corpus.replace_random_words(clean[12][1], 0, 2), "big")]
    null_id_row = (None, corpus.generate_text("nameless", 50), "big")
    df = corpus.table(
        spark, [*with_boilerplate, *clean[8:], *low_quality, *duplicates, null_id_row]
    )
    docs = corpus.with_conflicting_columns(df, "kept", "n_tokens")
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    sequences = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()

    stage_names = [name for name, _ in corpus_pipeline.STAGES[:-1]]
    stage_dfs = [spark.read.parquet(f"{tmp_path}/out/{name}") for name in stage_names]
    filtered, line_deduped, near_deduped, mixed = (
        [row[:3] for row in stage_df.collect()] for stage_df in stage_dfs
    )
    assert all(stage_df.dtypes == docs.dtypes for stage_df in stage_dfs)
    assert Counter(filtered) == Counter(
        [*with_boilerplate, *clean[8:], *duplicates, null_id_row]
    )
    assert Counter(line_deduped) == Counter(
        [with_boilerplate[0], *clean[1:], *duplicates[-2:], null_id_row]
    )
    assert Counter(near_deduped) == Counter(
        [with_boilerplate[0], *clean[1:], null_id_row]
    )
    assert (
        set(mixed) <= set(near_deduped)
        and sum(source is None for *_, source in mixed) > 9
    )
    assert sum(sequence.n_tokens for sequence in sequences) == sum(
        len(corpus.token_ids(WORD_BPE, text)) for _, text, _ in mixed
    )

    files_before_rerun = list_data_files(tmp_path)
    assert (
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()
        == sequences
    )
    assert list_data_files(tmp_path) == files_before_rerun


def test_returns_empty_output_when_all_documents_are_filtered_out(spark, tmp_path):
    corpus.documents(spark, [None, "too short"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
