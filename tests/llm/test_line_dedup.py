"""Removal of repeated three-line windows, against a direct search through a small corpus."""

from pyspark.sql import functions as F

from tests.llm.corpus import frame
from trialscope.llm.line_dedup import remove_repeated_lines


def expected(texts):
    seen, out = set(), []
    for text in texts:
        if text is None:
            out.append(None)
            continue
        lines = text.split("\n")
        places = [i for i, line in enumerate(lines) if line.strip()]
        size, cut = min(3, len(places)), set()
        for i in range(len(places) - size + 1 if places else 0):
            window = tuple(lines[p] for p in places[i : i + size])
            if window in seen:
                cut.update(range(i, i + size))
            seen.add(window)
        gone = {k for i in cut for k in range(places[i], places[i + 1] if i + 1 < len(places) else len(lines))}
        out.append("\n".join(line for k, line in enumerate(lines) if k not in gone))
    return out


def test_small_rows(spark):
    texts = [
        "a\nb\nc\nd\ne",
        "x\nb\nc\nd\ny\nb\nc\nz",
        "b\n\nc\nd\n \ne\nq\na\nb\nc\nd",
        "r\nr\nr\nr\nr",
        "one line", "one line", "one line\nmore", "", None, "\n\n", "a\nb\nc\nd\ne\n\n",
        "\n".join(str(i % 700) for i in range(3000)),
    ]
    got = remove_repeated_lines(frame(spark, texts).withColumn("spans", F.lit(1)))
    rows = sorted(got.collect(), key=lambda r: r.doc_id)
    assert [r.text for r in rows] == expected(texts)
    assert rows[0].removed_lines == 0 and rows[1].removed_lines == 3 and rows[5].removed_lines == 1
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "spans", "removed_lines"]


def test_repeated_rows_and_null_ids(spark):
    docs = frame(spark, ["a\nb\nc", "a\nb\nc", "a\nb\nc\nd"], [None, None, 4])
    assert sorted(r.text for r in remove_repeated_lines(docs).collect()) == ["a\nb\nc", "a\nb\nc", "d"]
    assert remove_repeated_lines(docs.limit(0)).collect() == []
