"""Token files: what is read back equals direct encoding.  All texts are made up for the tests."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfline.llm import token_files

END = 2
SHAPE = "doc_id long, text string, task string, file int, start string, ids string"


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("file_ids", [50, 1 << 22])
def test_round_trip(spark, tmp_path, monkeypatch, model, file_ids):
    monkeypatch.setattr(token_files, "FILE_IDS", file_ids)
    texts = [None, "", " \n\t ", "It's 1,234 o'clock... É x\x0b\x1cy!", "ends<|endoftext|> <|startoftext|>here", "café ÉCOLE ΣΑΣ İ", "word " * 70_000, "日本語 text"]
    texts += [f"Number {i}, the same words; and again: number {i}." for i in range(60)]
    rows = [(len(texts) - i, text, "t", 1, "s", "i") for i, text in enumerate(texts)]
    rows += [rows[9], (None, "without an id", None, None, None, None)]
    token_files.write(spark.createDataFrame(rows, SHAPE).repartition(5), f"{tmp_path}/ids", model, END)
    found = token_files.read(spark, f"{tmp_path}/ids").selectExpr("*", "CAST(octet_length(ids) / 4 AS long) AS n_tokens")
    found = sorted(token_files.with_starts(found).collect(), key=lambda r: r.start)

    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0))
    direct = Tokenizer.from_str(model).encode_batch([r[1] or "" for r in rows], add_special_tokens=False)
    start = 0
    for row, expected, got in zip(rows, direct, found, strict=True):
        assert (got.doc_id, got.start) == (row[0], start)
        assert np.frombuffer(got.ids, "<u4").tolist() == [*expected.ids, END]
        start += len(expected.ids) + 1


def test_empty_table(spark, tmp_path, model):
    token_files.write(spark.createDataFrame([], SHAPE), f"{tmp_path}/none", model, END)
    assert token_files.read(spark, f"{tmp_path}/none").count() == 0


def test_other_files_are_refused():
    with pytest.raises(ValueError, match="token ids"):
        token_files.unpacked(b"x" * 100)
