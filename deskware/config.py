"""Business constants of the call desk.

Every value here is a default; the jobs take them as parameters so a desk
with other rates or countries can pass its own.
"""

from __future__ import annotations

# First surrogate key of each table.
CALL_ID_START = 4001
STOCKSPOT_ID_START = 5000
EXRATE_ID_START = 9000
STATE_ID_START = 1
# Investor ids continue from the largest past investor number; 2000 when there is none.
EMPTY_INVESTOR_MAX = 2000

# International dialling codes by country name (lower case).
DIALLING_CODES = {
    "israel": "972",
    "france": "33",
    "spain": "34",
    "germany": "49",
    "greece": "30",
    "usa": "1",
    "england": "44",
}

# Country demonyms the new-investor feed uses, mapped to the country name.
STATE_ALIASES = {"israeli": "israel"}

# Country whose local phone numbers drop the trunk zero and the dash.
LOCAL_FORMAT_COUNTRY = "israel"

# Email providers approved by hand on top of those past investors use.
MANUAL_PROVIDERS = ("grazi",)

# Stock type (match key) that earns the low commission and fee rates.
BLUE_CHIP = "blue chip stock"

# Broker pay: a base per distinct call group plus a commission on traded dollars.
BASE_PAY = "100"
COMMISSION_BLUE_CHIP = "0.01"
COMMISSION_OTHER = "0.5"

# Company income: a trading fee on cost plus a currency fee per foreign trade.
FEE_BLUE_CHIP = "0.0025"
FEE_OTHER = "0.005"
FX_SHEKEL = "0.02"
FX_EURO = "0.01"
SHEKEL = "shekel"
EURO = "euro"

# Status labels of a call.
PURCHASED = "purchased"
SOLD = "sold"
