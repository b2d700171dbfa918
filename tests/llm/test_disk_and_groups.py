"""What jobs of many steps leave on disk, and how often lines of a large group are compared."""

import random
import time

import pytest
from pyspark.sql import functions as F

from podium.llm import line_dedup
from podium.llm.language_model import score_texts
from podium.llm.line_dedup import remove_repeated_lines


def shuffle_files(spark):
    found = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(found.size()) if (name := found.apply(i).getName()).startswith("shuffle_")}


@pytest.mark.parametrize("job", [remove_repeated_lines, lambda docs: score_texts(docs, F.lit(True))], ids=["lines", "scores"])
def test_steps_that_are_over_leave_no_shuffle_files(spark, job):
    docs = spark.createDataFrame([(i, f"line {i % 7} of a text\nand {i} more words") for i in range(60)], "doc_id long, text string")
    before = shuffle_files(spark)
    result = job(docs)
    patience = time.time() + 10
    while (left := shuffle_files(spark) - before) and time.time() < patience:
        time.sleep(0.2)
    assert not left
    assert result.count() == 60


def test_lines_connected_through_others_are_not_compared_pair_by_pair(spark, monkeypatch):
    """Each line (made up for the test) has one more change than the one before, so only near ones are similar."""
    draw = random.Random(8)
    base = "".join(draw.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(300))
    lines = ["".join(base[at : at + 4] + "#" for at in range(0, 5 * n, 5)) + base[5 * n :] for n in range(40)]
    compared, across = [], line_dedup.across
    monkeypatch.setattr(line_dedup, "across", lambda members, *rest: compared.append(members.count()) or across(members, *rest))
    found = remove_repeated_lines(spark.createDataFrame([*enumerate(lines)], "doc_id long, text string"))
    assert found.where("n_removed = 0").count() == 1
    assert compared == [0]
