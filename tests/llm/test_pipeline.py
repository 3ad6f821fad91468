"""The pipeline from raw documents to training sequences. All texts and credentials are made up."""

import os
import random
import tempfile
from collections import defaultdict

import corpus_pipeline
from tokenizers import Tokenizer


def sentence(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n))


def test_kept_documents_can_be_rebuilt_from_the_sequences(spark):
    rng = random.Random(3)
    clean = [f"{sentence(rng, rng.choice([60, 200, 3_000]))}." for _ in range(20)]
    item = sentence(rng, 40)
    secret = "".join(rng.choices("0123456789abcdef", k=32))
    texts = [*clean, clean[0], clean[1].upper(), f"{sentence(rng, 60)} {item} {sentence(rng, 60)}", "too short", None, sentence(rng, 9) * 20,
             f"{clean[2][:400]} key {secret} {sentence(rng, 80)}"]
    folder = tempfile.mkdtemp(prefix="corpus-")
    rows = [(k, t, "en", "web", len(t or "")) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    sequences, documents = defaultdict(dict), defaultdict(list)
    for r in corpus_pipeline.run(spark, folder).collect():
        assert len(r["ids"]) == r["length"]
        sequences[r["sequence_id"]][r["offset"]] = r["ids"]
        documents[r["doc_id"]].append((r["start"], r["ids"]))
    for pieces in sequences.values():
        at = 0
        for offset in sorted(pieces):
            assert offset == at
            at += len(pieces[offset])
        assert at <= 2048
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rebuilt = {k: [i for _, ids in sorted(pieces) for i in ids] for k, pieces in documents.items()}
    masked = len(texts) - 1
    assert set(rebuilt) == {*range(20), masked}
    assert all(rebuilt[k] == [*tokenizer.encode(texts[k], add_special_tokens=False).ids, 0] for k in range(20))
    assert secret not in tokenizer.decode(rebuilt[masked]) and "[secret]" in tokenizer.decode(rebuilt[masked])
