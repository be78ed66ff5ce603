"""Test that each pipeline stage drops exactly the documents it targets."""

import corpus_pipeline
from imagelens.plans.lineage import materialize_parquet
from tests.llm.corpus import SYLLABLES, junk, prose, table, add_conflicting_columns

BENCHMARK_ITEM = prose(5000, 30)
LANGS = list(SYLLABLES)
CLEAN_DOCS = [
    (seed, prose(seed, 300, LANGS[seed % 3]), LANGS[seed % 3], f"s{seed % 4}")
    for seed in range(120)
]
LOW_QUALITY_DOCS = [
    (seed, junk(seed, 200, LANGS[seed % 3]), LANGS[seed % 3], "s0")
    for seed in range(200, 280)
]
DOCS_WITHOUT_WORDS = [
    (300, None, "aa", "s0"),
    (301, "", None, None),
    (302, "1 2 3", "bb", "s1"),
]
DUPLICATE_DOCS = [
    (400, CLEAN_DOCS[0][1], None, None),
    (401, CLEAN_DOCS[1][1].replace(" ", "  "), "bb", "s2"),
    (None, prose(401), "aa"),
]
CONTAMINATED_DOCS = [
    (500, f"{prose(500, 200)} {BENCHMARK_ITEM} {prose(501, 200)}", "aa", "s1")
]


def write_data_folder(spark, data_dir, rows) -> str:
    labels = [
        *((row[0], 1) for row in CLEAN_DOCS),
        *((row[0], 0) for row in LOW_QUALITY_DOCS),
        (300, None),
        (None, 1),
    ]
    add_conflicting_columns(table(spark, "documents", rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, "labels", labels if rows else []).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, "benchmark", [(0, BENCHMARK_ITEM)] if rows else []).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    data_dir = write_data_folder(
        spark,
        tmp_path,
        [
            *CLEAN_DOCS,
            CLEAN_DOCS[5],
            *LOW_QUALITY_DOCS,
            *DOCS_WITHOUT_WORDS,
            *DUPLICATE_DOCS,
            *CONTAMINATED_DOCS,
        ],
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_columns, expected_rows = docs.columns, set(docs.collect())
    for (_, stage), dropped_docs in zip(
        corpus_pipeline.STAGES,
        (DOCS_WITHOUT_WORDS, LOW_QUALITY_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS),
    ):
        docs = materialize_parquet(stage(spark, docs, data_dir))
        expected_rows = {
            row
            for row in expected_rows
            if row.doc_id not in {doc[0] for doc in dropped_docs}
        }
        assert (docs.columns, set(docs.collect())) == (expected_columns, expected_rows)
    assert docs.count() == len(CLEAN_DOCS)
    taken_by_source = dict(
        corpus_pipeline.mixing_stage(spark, docs, data_dir)
        .groupBy("source")
        .sum("taken")
        .collect()
    )
    assert [
        round(13 * taken_by_source[f"s{i}"] / (300 * len(CLEAN_DOCS)), 1)
        for i in range(4)
    ] == [5, 2, 1, 5]


def test_empty_input_produces_empty_mix(spark, tmp_path):
    mixed = corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, []))
    assert (mixed.columns[-1], mixed.collect()) == ("taken", [])
