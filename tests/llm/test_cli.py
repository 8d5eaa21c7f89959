"""CLI tests that run each operator with an option that affects its output."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from forecourt.llm.cli import main
from forecourt.llm.queries import standard_tokenizer

# The password is a dummy test value.
TEXTS = ["one two three\nfour", "one two three\nfive", "password = notreal"]
DOCS = [{"doc_id": i, "text": text, "source": "aab"[i]} for i, text in enumerate(TEXTS)]


def run(folder, job, *options, rows=DOCS):
    pq.write_table(pa.Table.from_pylist(rows), folder / "input.parquet")
    main([job, str(folder / "input.parquet"), str(folder / "output"), *options])
    return pq.read_table(folder / "output").to_pylist()


@pytest.mark.parametrize(
    ("arguments", "texts"),
    [
        ("quality --min-words 4 --min-probability 0", TEXTS[:2]),
        ("lines --min-chars 13", [TEXTS[0], "five", TEXTS[2]]),
        ("near-duplicates --shingle-words 1 --threshold 0.6", [TEXTS[0], TEXTS[2]]),
        ("passages --min-words 3", [TEXTS[0], "five", TEXTS[2]]),
        ("strings --min-bytes 15", ["our", "ive", TEXTS[2]]),
        ("mix --weights b=1 --max-epochs 2", [TEXTS[2]] * 2),
    ],
)
def test_document_jobs_write_expected_text_and_preserve_columns(
    tmp_path, arguments, texts
):
    result = sorted(run(tmp_path, *arguments.split()), key=lambda row: row["doc_id"])
    assert [row["text"] for row in result] == texts
    assert all(row.keys() == DOCS[0].keys() for row in result)


def test_secrets_job_reports_only_rows_with_findings(tmp_path):
    result = run(
        tmp_path, "secrets", "--ledger", str(tmp_path / "ledger"), "--names", "source"
    )
    assert result == [
        {"source": "b", "findings": [{"kind": "assign", "start": 0, "end": 18}]}
    ]


def test_chat_job_formats_plain_text_turns(tmp_path):
    # The turn is synthetic test data.
    turns = [{"conv_id": 1, "turn": 0, "role": "bot", "text": "hi"}]
    (chat,) = run(tmp_path, "chat", "--loss-role", "bot", rows=turns)
    assert (chat["text"], chat["loss_spans"]) == (
        "<|im_start|>bot\nhi<|im_end|>\n",
        [{"start": 16, "end": 18}],
    )


def test_pack_job_includes_every_document(tmp_path, tokenizer_dir):
    sequences = run(
        tmp_path,
        "pack",
        "--tokenizer",
        standard_tokenizer(tokenizer_dir),
        "--capacity",
        "12",
    )
    assert sorted(
        doc_id for sequence in sequences for doc_id in sequence["doc_ids"]
    ) == [0, 1, 2]
    assert [
        len(sequence["ids"]) == 4 * sum(sequence["lengths"]) <= 48
        for sequence in sequences
    ] == [True] * 2


def test_does_not_overwrite_existing_output(tmp_path):
    fingerprints = run(tmp_path, "fingerprints", "--versions", "source")
    assert [row["near_source"] for row in fingerprints] == [0, 0, 0]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run(tmp_path, "fingerprints")
    assert pq.read_table(tmp_path / "output").to_pylist() == fingerprints
