"""Boilerplate lines are found by the number of different texts that have them.

All texts here are made up for the tests.
"""

import random

from ledgerlens.llm import line_quality

SCHEMA = "doc_id long, text string, source string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 7))) for _ in range(n))


def test_all_lines_of_a_repeated_block_are_boilerplate(spark):
    menu = "\n".join(prose(i, 8) for i in range(5))
    texts = [f"{prose(i + 100, 40)}\n{menu}\n{prose(i + 200, 40)}" for i in range(30)]
    texts.append(f"{menu}\n{prose(300, 5)}")
    table = spark.createDataFrame([(i, t, "h") for i, t in enumerate(texts)], SCHEMA)
    got = {r["doc_id"]: r for r in line_quality.judge_documents(table).collect()}
    assert {r["n_boilerplate_words"] for r in got.values()} == {40}
    assert [i for i, r in got.items() if not r["kept"]] == [30]


def test_copies_of_one_text_do_not_hide_boilerplate(spark):
    notice = prose(400, 20)
    texts = [f"{prose(i + 500, 40)}\n{notice}" for i in range(40)] + [prose(600, 50)] * 960
    table = spark.createDataFrame([(i, t, "h") for i, t in enumerate(texts)], SCHEMA)
    got = {r["doc_id"]: r["n_boilerplate_words"] for r in line_quality.judge_documents(table).collect()}
    assert got == {i: 20 if i < 40 else 0 for i in range(1000)}


def test_kept_documents_lose_the_notice(spark):
    notice = prose(700, 12)
    texts = [f"{prose(i + 800, 40)}\n{notice}\n\n  {notice.upper()} \n{prose(i + 900, 40)}" for i in range(30)]
    rows = [(i, t, "h", len(t), "clash", "clash") for i, t in enumerate(texts)]
    clean = (77, f"{prose(990, 40)}\n\n{prose(991, 3)}\n", None, 5, None, None)
    table = spark.createDataFrame([*rows, clean, clean, (78, None, None, None, None, None)],
                                  SCHEMA + ", n_chars long, line string, _kept string")
    kept = line_quality.keep_good_documents(table)
    assert kept.columns == table.columns
    got = sorted((tuple(r) for r in kept.collect()), key=str)
    expected = []
    for i, _, host, _, *more in rows:
        text = f"{prose(i + 800, 40)}\n\n{prose(i + 900, 40)}"
        expected.append((i, text, host, len(text), *more))
    assert got == sorted([*expected, clean, clean], key=str)
