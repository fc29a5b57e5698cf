"""The command line over a folder of stroke documents made up for the test."""

import json

import pytest

from inkframe import __main__ as cli


@pytest.fixture
def folder(tmp_path):
    line = [{"x": 5, "y": 100 - 3 * i} for i in range(20)]
    for name, body in {"I.json": json.dumps(line), "deep/I_2.json": json.dumps(line), "L.json": json.dumps(line), "Z.json": "[{"}.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(body)
    return tmp_path


def test_score_corpus(spark, folder, capsys):
    assert cli.main(["score-corpus", "--input", f"{folder}/in"]) == 1
    said = capsys.readouterr().out
    assert "2/4 passed" in said and "L.json: expected {L}, got {I}" in said and "Z.json: expected {Z}, got {}" in said
    assert cli.main(["score-corpus", "--input", f"{folder}/in/deep"]) == 0


def test_recognize_files(spark, folder, capsys):
    assert cli.main(["recognize-files", "--input", f"{folder}/in", "--out", f"{folder}/out"]) == 0
    assert "3 candidate rows" in capsys.readouterr().out
    rows = [r.value for r in spark.read.text(f"{folder}/out/candidates").collect()]
    assert len(rows) == 3 and all(row.endswith(",I") for row in rows)
    with pytest.raises(SystemExit):
        cli.main(["recognize-files", "--input", f"{folder}/in"])
