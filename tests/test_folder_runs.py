"""Whole runs over text folders and loose records, and similar product names.

All orders and names below are made up for the test.
"""

import random
from itertools import combinations
from pathlib import Path
from orderlens.operators.products import close_names, similar_products
from orderlens.sources.order_files import read_text_folder

NAMES = ["_draft PO_1.txt", ".~PO_2.txt", "50% off_PO_3.txt", "a%20b #4 PO_4.txt", "c+d_PO_5.txt", "Añejo_PO_6.txt"]
ORDER = "Order\n12 units of Brass Hinge (Item Code: BH-1)\nPlease confirm delivery by March 5, 2031.\nRegards,\nAda Abel\n"


def test_folder_keeps_every_text_file(spark, tmp_path: Path):
    deep = tmp_path / "in" / "acct 1%"
    deep.mkdir(parents=True)
    for name in NAMES:
        (deep / name).write_bytes(name.encode())
    (tmp_path / "PO_7.txt").write_bytes(b"")
    (tmp_path / "PO_8.TXT").write_bytes(b"not a text order")
    rows = read_text_folder(spark, str(tmp_path)).collect()
    assert {(r.folder, r.file_name, bytes(r.content), r.length) for r in rows} == {
        ("in/acct 1%", name, name.encode(), len(name.encode())) for name in NAMES
    } | {("", "PO_7.txt", b"", 0)}
    assert len({r.file_id for r in rows}) == len(rows)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_close_names_equal_all_pairs(spark):
    draw = random.Random(5)
    names = {"".join(draw.choices("abé ", k=draw.randint(0, 9))) for _ in range(250)}
    want = {(*sorted(p), d) for p in combinations(names, 2) if (d := edit_distance(*p)) <= 2}
    got = close_names(spark.createDataFrame([(n,) for n in names], "name string")).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_similar_products(spark):
    rows = [("Brass  Hinge", "B-1"), ("brass hinge", "B-2"), ("Brass Hinges", "B-2"), ("Glue", "G"), ("Glu", "H")]
    got = similar_products(spark.createDataFrame(rows, "item_name string, item_code string")).collect()
    assert {tuple(r) for r in got} == {("brass hinge", "brass hinges", 1, 2, 1, True), ("glu", "glue", 1, 1, 1, False)}
