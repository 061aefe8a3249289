"""A three-call desk small enough to work out by hand.

All names, emails and phones here are made up for the tests.
"""

from __future__ import annotations

from datetime import date, timedelta


def _days(start: date, n: int) -> list[str]:
    return [(start + timedelta(days=i)).strftime("%d/%m/%Y") for i in range(n)]


def three_call_feeds(spark) -> dict:
    days = _days(date(2023, 1, 1), 120)
    brokers = spark.createDataFrame(
        [(1001, "Dana Levi", 1001, "03/02/1985"), (1002, "Omer Katz", 1001, "01/01/1990"),
         (1005, "Yael", 1007, "05/05/1980"), (1007, "Ron Ben David", 1007, None)],
        "num long, name string, managerid long, bdate string",
    )
    stocks = spark.createDataFrame(
        [(3006, "Blue Corp", "Blue Chip Stock"), (3007, "Tiny Mines", "Penny Stock ")],
        "num long, name string, type string",
    )
    spots = spark.createDataFrame(
        [(3006, d, 143) for d in days] + [(3007, d, 4) for d in days],
        "num long, time string, value int",
    ).selectExpr("num", "time", "cast(value as decimal(18,4)) as value")
    rates = spark.createDataFrame([(d, 0.2800, 1.1388) for d in days], "date string, s_to_d double, e_to_d double").selectExpr(
        "date", "cast(s_to_d as decimal(18,4)) s_to_d", "cast(e_to_d as decimal(18,4)) e_to_d"
    )
    past = spark.createDataFrame(
        [(2001, "Noa Ziv", "noa@gmail.com", "France", "Euro", "33-1234567", 100000),
         (2002, "Eli Sade", "eli@yahoo.com", "USA", "Dollar", "1-5550000", 90000),
         (2003, "Gil Or", "gil@walla.co.il", "Israel", "Shekel", "972-501234567", 80000),
         (2004, "Kim Ray", "kim@gmail.com", "England", "Euro", "44-2070000", 70000)],
        "num long, name string, email string, state string, cur string, phone string, annual_salary int",
    )
    new = spark.createDataFrame(
        [(1, "Tal Ron", "tal@walla.com", "Israeli", None, "050-9878656"),
         (2, "Ben Lee", "ben@gmail.com", "England ", 50000, "73998765")],
        "src_seq long, investor_name string, email string, state string, income int, phone string",
    )
    calls = spark.createDataFrame(
        [(1, "yael ", "01/01/2023", "blue corp", "8580$", 2001, 1),
         (2, "1002", "01/01/2023", "Tiny Mines", "396$", 2002, 1),
         (3, "Dana Levi", "01/01/2023", "no sale", None, 2003, 1)],
        "src_seq long, broker string, date string, stock string, value string, iid long, month int",
    )
    return {"brokers": brokers, "stocks": stocks, "stock_spots": spots, "exchange_rates": rates,
            "past_investors": past, "new_investors": new, "call_log": calls}
