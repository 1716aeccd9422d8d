import corpus_pipeline
from rungwise.llm.bpe import decode_tokens
from rungwise.llm.corpus import load_default_tokenizer
from tests.llm.building import collect_by_id, make_documents, random_text


def test_pipeline_applies_each_filter_and_tokenizes_remaining_documents(
    spark, tmp_path
):
    shared_lines = "\n".join(random_text(seed, 10) for seed in (1000, 1001, 1002))
    benchmark_text = random_text(1003, 30)
    clean_texts = [random_text(seed, 200) for seed in range(200)] + [
        f"{random_text(1004, 50)}\n{shared_lines}"
    ]
    partial_duplicate = f"{shared_lines}\n{random_text(1005, 50)}"
    # Synthetic toxic texts, partly using invented words.
    toxic_texts = [
        f"{random_text(seed, 100)} idiot grobnik stupid moron snarvel"
        for seed in range(2000, 2030)
    ]
    removed_texts = [
        shared_lines,
        clean_texts[0],
        f"{clean_texts[1]} and more",
        f"{random_text(1006, 80)} {benchmark_text} {random_text(1007, 80)}",
        *toxic_texts,
    ]

    docs = make_documents(
        spark, [*clean_texts, partial_duplicate, *removed_texts]
    ).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = docs.filter("doc_id % 2 = 0").selectExpr(
        "doc_id", "int(contains(text, 'grobnik')) AS toxic"
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame(
        [(0, benchmark_text)], "item_id BIGINT, text STRING"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))

    decoded = decode_tokens(
        corpus_pipeline.run(spark, str(tmp_path)), load_default_tokenizer()
    )
    expected = [
        (doc_id, text.encode(), len(text))
        for doc_id, text in enumerate([*clean_texts, random_text(1005, 50)])
    ]
    assert collect_by_id(decoded, "doc_id", "decoded", "n_chars") == expected
