import datetime as dt

from pyspark.sql import functions as F

from hirescope.functions import (
    extract_skills,
    half_up_ratio,
    normalize_location,
    parse_posted_date,
    parse_salary,
    skill_category,
    title_case,
)
from hirescope.sources.feed import null_na_tokens


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


D = dt.date(2024, 3, 5)


def test_dates_accepted(spark):
    values = [
        "2024-03-05",
        "2024-3-5",
        "05/03/2024",
        "5/3/2024",
        "05-Mar-2024",
        "05-MAR-2024",
        "05 March, 2024",
        "5 march, 2024",
        "\t2024-03-05 ",
        "Mar 2024",
        "mar  2024",
        "29/02/2024",
        "5 March,  2024",
    ]
    got = _one_col(spark, values, parse_posted_date)
    assert got[:9] == [D] * 9
    assert got[9:11] == [dt.date(2024, 3, 1)] * 2
    assert got[11] == dt.date(2024, 2, 29)
    assert got[12] == D


def test_dates_rejected(spark):
    values = [
        "March 2024",
        "Sept 2024",
        "05 Mar, 2024",
        "05-March-2024",
        "31/02/2024",
        "03/25/2024",
        "2024-03-05 10:00",
        "last week",
        "",
        None,
        "05/03/24",
        "0000-01-01",
        "2024-003-005",
        "2024-00-10",
        "x2024-03-05",
    ]
    assert _one_col(spark, values, parse_posted_date) == [None] * len(values)


def test_salaries(spark):
    cases = {
        "₹5L - ₹7L PA": (5, 7),
        "4-6 LPA": (4, 6),
        "INR 8,00,000 - 11,00,000": (8, 11),
        "Rs 3L to 4L per annum": (3, 4),
        "4.5-6.25 LPA": (4.5, 6.25),
        "9-6 LPA": (6, 9),
        "Rs.5L": (5, 5),
        "2 yrs, 5-7 LPA": (2, 5),
        "50k per month": (50, 50),
        "INR 1,00,00,000": (100, 100),
        "INR 1,05,00,000": (105, 105),
        "INR 5,50,000": (550000, 550000),
        "Competitive": (None, None),
        "": (None, None),
        "   ": (None, None),
        None: (None, None),
        "५-७ LPA": (None, None),
        "5–7 LPA": (5, 7),
    }
    got = _one_col(spark, list(cases), lambda c: parse_salary(c))
    assert [(r["salary_min_lpa"], r["salary_max_lpa"]) for r in got] == list(cases.values())


def test_locations(spark):
    cases = {
        "Bengaluru, Karnataka": "Bangalore",
        "mumbai ": "Mumbai",
        "Bengaluru\t": "Bangalore",
        " delhi ncr": "Delhi",
        "navi-mumbai": "Navi-Mumbai",
        "KOLKATA, wb": "Kolkata, Wb",
        "sector 5b": "Sector 5B",
        "o'neil town": "O'Neil Town",
        "  ": "",
        None: "Unknown",
        "ＰＵＮＥ": "Ｐｕｎｅ",
        "élan city": "Élan City",
    }
    assert _one_col(spark, list(cases), normalize_location) == list(cases.values())


def test_title_case_null(spark):
    assert _one_col(spark, [None, "ab-cd"], title_case) == [None, "Ab-Cd"]


def test_skills(spark):
    cases = {
        "We query postgres with sql; reports run in PBI, Excel/VBA and PYTHON": [
            "Excel",
            "PostgreSQL",
            "Power BI",
            "Python",
            "SQL",
        ],
        "Advanced Excel": ["Advanced Excel"],
        "MS Excel/VBA": ["Excel", "VBA"],
        "Advanced Excel/VBA": ["Advanced Excel", "VBA"],
        "R&D": ["R"],
        "éR": ["R"],
        "python_dev T-SQL": ["Python", "SQL"],
        "SQL,R,SQL": ["R", "SQL"],
        "communication skillset": ["Communication Skills"],
        "dbt AWS a/b testing": ["A/B Testing", "AWS", "dbt"],
        "Reporting, HTML, NoSQL, Python3, PowerBI": [],
        "Power  BI": [],
        "": [],
        None: [],
        "ml and stakeholder mgmt, power-bi\nLooker": [
            "Looker",
            "Machine Learning",
            "Power BI",
            "Stakeholder Management",
        ],
    }
    assert _one_col(spark, list(cases), extract_skills) == list(cases.values())


def test_categories(spark):
    values = ["Python", "python", " SQL", "Power BI ", "PBI", "Kubernetes", "dbt", None]
    assert _one_col(spark, values, skill_category) == [
        "Programming",
        "Other",
        "Other",
        "Other",
        "Other",
        "Other",
        "Data Engineering",
        "Other",
    ]


def test_na_tokens(spark):
    df = spark.createDataFrame(
        [("", "N/A"), ("null", "None"), ("NA", "  "), ("n/a ", "Nan")], "posting_id string, title string"
    )
    got = [tuple(r) for r in null_na_tokens(df).collect()]
    assert got == [(None, None), (None, None), (None, "  "), ("n/a ", "Nan")]


def test_half_up(spark):
    df = spark.createDataFrame([(1005, 1000), (1004999, 1000000), (25, 10), (5, 0), (2, 3)], "a long, b long")
    got = [r[0] for r in df.select(half_up_ratio(F.col("a"), F.col("b"), 2)).collect()]
    assert got == [1.01, 1.0, 2.5, None, 0.67]
