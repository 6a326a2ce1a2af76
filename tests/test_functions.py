from pyspark.sql import functions as F
from teebox.functions.names import clean_board_name, match_key, title_case
from teebox.functions.scores import parse_position, parse_to_par
from teebox.functions.times import parse_feed_time
from teebox.operators.reports import percent_label


def one(spark, expr, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_match_key_and_cleaning(spark):
    assert one(spark, match_key, ["Ann-Marie  Van Dyke", None]) == ["annmarievandyke", None]
    assert one(spark, clean_board_name, ["A (a) B (b)", "Cy Cedar (a)", "Jo-Ann Ash", "No ( close"]) == [
        "A", "Cy Cedar", "JoAnn Ash", "No ( close"]


def test_title_case(spark):
    assert one(spark, title_case, ["o'brannagh", "ANN mcDONALD-smith", " bob  x", "", None]) == [
        "O'Brannagh", "Ann Mcdonald-Smith", " Bob  X", "", None]


def test_to_par_and_position(spark):
    assert one(spark, parse_to_par, ["E", "-", "+3", "-5", "12", "CUT", "??", "--", None]) == [
        0, 0, 3, -5, 12, None, None, None, None]
    assert one(spark, parse_position, ["T3", "1", "-", "WD", None]) == [3, 1, None, None, None]


def test_feed_time_formats(spark):
    got = one(spark, lambda c: F.date_format(parse_feed_time(c), "yyyy-MM-dd HH:mm:ss"), [
        "2024-04-04T03:15:18Z", "2024-04-04 09:26:26", "2024-04-07T05:56:06+00:00", "2024-04-07T05:56:06-05:00", "junk"])
    assert got == ["2024-04-04 03:15:18", "2024-04-04 09:26:26", "2024-04-07 05:56:06", "2024-04-07 10:56:06", None]


def test_percent_label_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1, 8), (3, 8), (23, 40), (0, 5)], "p int, n int")
    got = [r[0] for r in df.select(percent_label(F.col("p") / F.col("n") * F.lit(100.0))).collect()]
    assert got == ["12%", "38%", "57%", "0%"]
