"""deskware: a Spark warehouse for a brokerage call desk.

Raw desk feeds (call log, broker roster, stock list, daily prices, daily
exchange rates and two investor feeds) are cleaned into a dimensional
warehouse, checked against key and business rules, and summarised into
ranked sales, payroll, fee income and profit marts.  Every job is a
DataFrame function built from Spark's own expressions, so Catalyst plans
and distributes the work.
"""

__version__ = "0.1.0"
