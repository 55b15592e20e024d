"""A golden dataset small enough to verify by hand, reported for the 30 days before 2024-04-01.

A: a delivered version takes precedence over a later update.
B: the latest `delivered_at` wins, regardless of `updated_at`.
C: the cutoff is inclusive and applies before deduplication; two sellers share a name.
D: an unknown seller, and a line that fails three checks.
E: a future date and no lines.
F: a full tie, broken by the lowest id.
G: the latest `updated_at` wins when no version is delivered.
H: outside the period, but included in the funnel.
"""

from datetime import datetime

from orderloom import Period

PERIOD = Period(days=30, as_of=datetime(2024, 4, 1))

DELIVERY = {
    "sellers": """\
id,name
1,Alpha
2,Beta
3,Alpha
4,Gamma
""",
    "orders": """\
id,external_id,date,channel,seller_id,status,updated_at,delivered_at
1,A,2024-03-10,site,1,delivered,2024-03-11,2024-03-15
2,A,2024-03-12,site,1,cancelled,2024-03-30,
3,B,2024-03-05,ozon,2,delivered,2024-03-29,2024-03-08
4,B,2024-03-06,ozon,2,delivered,2024-03-07,2024-03-09
5,C,2024-03-01T23:59:59,site,1,delivered,2024-03-03,2024-03-05
6,C,2024-03-02,site,3,paid,2024-03-03,
7,D,2024-03-20,b24,99,shipped,2024-03-21,
8,E,2024-04-02,b24,4,created,2024-04-03,
9,F,2024-03-15,ozon,2,prod_started,2024-03-16,
10,F,2024-03-15,ozon,2,prod_started,2024-03-16,
11,G,2024-03-18,site,2,prod_started,2024-03-19,
12,G,2024-03-17,site,2,cancelled,2024-03-22,
13,H,2024-01-10,site,1,cancelled,2024-01-11,
""",
    "order_items": """\
order_id,sku,qty,revenue,cost
1,TB-1000,2,300.00,200.00
1,CH-2000,1,80.00,100.00
2,TB-1000,1,999.00,1.00
3,ST-3000,1,999.00,1.00
4,ST-3000,3,450.50,300.00
5,WD-4000,1,999.00,1.00
6,WD-4000,0,0.00,0.00
7,DR-5000,-1,-130.00,-100.00
7,SH-6000,1,170.25,100.00
9,SH-6000,1,60.00,50.00
10,SH-6000,1,70.00,50.00
11,TB-1001,1,999.00,1.00
12,TB-1001,2,140.00,100.00
77,CH-2001,1,999.00,1.00
""",
}

EXPECTED_REPORT = {
    "export": """\
order_id,date,channel,seller,external_id,sku,qty,revenue,cost,margin,status
6,2024-03-02T00:00:00,site,Alpha,C,WD-4000,0,0.00,0.00,0.00,paid
4,2024-03-06T00:00:00,ozon,Beta,B,ST-3000,3,450.50,300.00,150.50,delivered
1,2024-03-10T00:00:00,site,Alpha,A,CH-2000,1,80.00,100.00,-20.00,delivered
1,2024-03-10T00:00:00,site,Alpha,A,TB-1000,2,300.00,200.00,100.00,delivered
9,2024-03-15T00:00:00,ozon,Beta,F,SH-6000,1,60.00,50.00,10.00,prod_started
12,2024-03-17T00:00:00,site,Beta,G,TB-1001,2,140.00,100.00,40.00,cancelled
7,2024-03-20T00:00:00,b24,,D,DR-5000,-1,-130.00,-100.00,-30.00,shipped
7,2024-03-20T00:00:00,b24,,D,SH-6000,1,170.25,100.00,70.25,shipped
8,2024-04-02T00:00:00,b24,Gamma,E,,,,,,created
""",
    "summary": """\
channel,seller,revenue_sum,cost_sum,margin_sum,items_count,orders_count
b24,Gamma,0.00,0.00,0.00,0,1
ozon,Beta,510.50,350.00,160.50,2,2
site,Alpha,380.00,300.00,80.00,3,2
site,Beta,140.00,100.00,40.00,1,1
""",
    "conversion": """\
stage,ratio
paid/created,0.375
prod_started/paid,1.6667
shipped/prod_started,0.8
delivered/shipped,0.75
delivered/created,0.375
""",
    "channel_margin": """\
channel,margin
ozon,160.50
site,120.00
b24,40.25
""",
    "qty_le_0": """\
order_id,external_id,sku,qty,status
6,C,WD-4000,0,paid
7,D,DR-5000,-1,shipped
""",
    "margin_lt_0": """\
order_id,external_id,sku,revenue,cost,margin,status
1,A,CH-2000,80.00,100.00,-20.00,delivered
7,D,DR-5000,-130.00,-100.00,-30.00,shipped
""",
    "missing_refs": """\
order_id,external_id,seller,channel,status
7,D,,b24,shipped
7,D,,b24,shipped
""",
    "duplicate_external_ids": """\
external_id,cnt
A,2
D,2
""",
}


def write_delivery(folder, **extra_lines):
    """Write the three CSV files to `folder`, appending any `extra_lines` given for each table."""
    folder.mkdir(parents=True, exist_ok=True)
    for table, text in DELIVERY.items():
        (folder / f"{table}.csv").write_text(
            text + extra_lines.get(table, ""), encoding="utf-8"
        )
    return str(folder)
