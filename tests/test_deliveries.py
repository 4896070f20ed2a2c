"""CSV deliveries with changing columns and difficult text."""

import csv
import random

import pytest

from riskloom.sources.deliveries import combine_deliveries

TEXTS = [' padded ', 'a "quoted" word', '"', ',', 'two\nlines', 'carriage\r\nreturn', 'back\\slash\\"', 'naïve 漢字', "it's", "NULL", "\t", "#no comment"]


def deliver(root, name, columns, rows):
    folder = root / name
    folder.mkdir(parents=True)
    for part, some in enumerate((rows[::2], rows[1::2])):  # two files, each with the header
        with open(folder / f"part-{part}.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file, lineterminator="\n").writerows([columns, *some])


@pytest.fixture
def loaded(spark, tmp_path):
    def load():
        report = combine_deliveries(spark, "made_up", str(tmp_path / "in"), str(tmp_path / "out"))
        return {r["column"]: tuple(r)[2:] for r in report.collect()}, spark.read.parquet(str(tmp_path / "out"))
    return tmp_path / "in", load


def test_rows_come_back_by_name(loaded):
    root, load = loaded
    rows = [(i, text, i / 4) for i, text in enumerate(TEXTS)]
    deliver(root, "2024-01-01", ["id", "text", "x"], rows)
    deliver(root, "2024-02-01", ["x", "id"], [(r[2], r[0] + 100) for r in rows])
    deliver(root, "2024-03-01", ["late", "text", "id"], [("", t, i + 200) for i, t, _ in rows])
    report, table = load()
    n = len(TEXTS)
    assert report == {"id": ("bigint", 3, 3 * n, 0), "text": ("string", 2, 3 * n, n), "x": ("double", 2, 3 * n, n), "late": ("string", 1, 3 * n, 3 * n)}
    wanted = ([(i, t, x, None) for i, t, x in rows] + [(i + 100, None, x, None) for i, _, x in rows] + [(i + 200, t, None, None) for i, t, _ in rows])
    assert sorted(map(tuple, table.select("id", "text", "x", "late").collect())) == sorted(wanted)


TYPES = {"whole": ("bigint", ["1", "-20", "007", "9" * 18]), "large": ("double", ["9" * 19, "1"]), "decimal": ("double", ["1", "-2.50", "1.5E-7", ".5"]),
         "padded": ("string", ["1", " 2"]), "ended": ("string", ["1", "2\n"]), "day": ("date", ["2024-02-29", "1999-12-31"]),
         "no_day": ("string", ["2024-02-30", "2024-01-01"]), "time": ("timestamp", ["2024-01-01T10:00:00.000Z", "2024-01-01T10:00:00+02:00"]),
         "mixed": ("string", ["2024-01-01", "12"]), "empty": ("string", [""]), "junk": ("string", ["28_", "28"]), "not_a_number": ("string", ["NaN", "1.0"])}


def test_types_fit_all_values_in_any_order(loaded):
    root, load = loaded
    chance = random.Random(4)
    for month in range(3):  # every delivery holds some of the values only
        names = chance.sample(list(TYPES), len(TYPES))
        deliver(root, f"2024-0{month + 1}-01", names,
                [[(TYPES[n][1] * 4)[i] if i % 3 == month and i < len(TYPES[n][1]) else "" for n in names] for i in range(6)])
    report, table = load()
    assert {name: found[0] for name, found in report.items()} == {name: kind for name, (kind, _) in TYPES.items()}
    assert table.count() == 18 and dict(table.dtypes) == {name: kind for name, (kind, _) in TYPES.items()}
    assert {r.whole for r in table.select("whole").dropna().collect()} == {1, -20, 7, 10 ** 18 - 1}


def test_no_deliveries(spark, tmp_path):
    (tmp_path / "in" / "2024-01-01").mkdir(parents=True)
    assert combine_deliveries(spark, "made_up", str(tmp_path / "in"), str(tmp_path / "out")).collect() == []
