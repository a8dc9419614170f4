"""The whole way from documents to packed sequences."""

import os
from collections import defaultdict

import corpus_pipeline


def test_pipeline_packs_clean_documents_into_gapless_sequences(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    documents = {r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
    pieces = corpus_pipeline.run(spark, folder).select("doc_id", "sequence_id", "offset", "length").collect()
    kept = {r.doc_id for r in pieces}
    assert kept <= documents and len(kept) > len(documents) / 2
    sequences = defaultdict(list)
    for r in pieces:
        sequences[r.sequence_id].append((r.offset, r.length))
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 2048 and (end == 2048 or end & (end - 1) == 0)
