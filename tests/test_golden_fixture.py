"""Ten hand-built orders, each aimed at one behaviour of the matching.

Orders 1..10 and receipts 1001..1012 are invented for the test.
"""

import csv
import io

import pytest

from basketlink.options import CORRECTED, DEFAULT
from basketlink.plans.core import run_matching
from basketlink.schema import MissingColumnsError

STORES = """store,city,division
1,A,N
2,A,N
3,B,S
"""

PRODUCTS = """upc,description
7777,CRV 12PK
7778,bottle FEE small
7779,big Reusable Bag red
"""

ORDER_LINES = """order_id,line_no,delivery_date,store,upc_raw,qty,item,is_redelivered,unit_price,revenue,fulfilled_type
1,1,2024-03-10,1,111111111119,2,Milk,false,3.00,6.00,Item
1,2,2024-03-10,1,4011,0,Banana,false,0.50,1.50,Item
1,3,2024-03-10,1,487,1,Bag Fee,false,0.10,0.10,Item
1,4,2024-03-10,1,1001,1,Eggs,true,2.00,2.00,Item
1,5,2024-03-10,1,1002,,Rice,false,2.00,2.00,Item
2,1,2024-03-10,1,2001,1,Tea,false,4.00,4.00,Item
3,1,2024-03-10,3,3001,1,Cake,false,9.99,9.99,Item
4,1,2024-03-10,3,5001,1,Salt,false,2.00,2.00,Item
5,1,2024-03-10,1,6001,1,Jam,false,3.33,3.33,Item
6,1,2024-03-20,1,7001,1,Oil,false,8.00,8.00,Item
7,1,2024-03-10,3,8001,1,Ham,false,3.00,3.00,Item
7,2,2024-03-10,3,8002,1,Brie,false,4.00,4.00,Substitution Item
8,1,2024-03-10,1,9001,1,Nuts,false,5.00,5.00,Item
9,1,2024-03-10,2,1201,1,Soap,false,2.75,2.75,Item
10,1,2024-03-10,2,1301,1,Lime,false,1.25,1.25,Item
10,2,2024-03-10,2,1301,1,Lime,false,1.25,1.25,Item
"""

POS_LINES = """txn_id,line_no,pos_date,store,upc,qty,line_sales,prod_type,account
1001,1,2024-03-10,1,11111111111,2,6.00,Std,53910000
1001,2,2024-03-10,1,4011,3,1.50,Std,53910000
1001,3,2024-03-10,1,487,1,0.10,Std,53910000
1001,4,2024-03-10,1,7777,1,0.60,Std,53910000
1001,5,2024-03-10,1,4011,1,0.50,Promo,53910000
1001,6,2024-03-10,1,4011,-1,0.50,Std,53910000
1001,7,2024-03-10,1,4011,1,0.00,Std,53910000
1001,8,2024-03-10,1,7778,1,0.05,Std,53910000
1001,9,2024-03-10,1,7779,1,0.99,Std,53910000
1002,1,2024-03-10,1,11111111111,2,6.00,Std,41110000
1002,2,2024-03-10,1,4011,3,1.50,Std,41110000
1003,1,2024-03-11,2,2001,1,4.00,Std,55530000
1004,1,2024-03-10,3,3999,1,9.99,Std,53910000
1005,1,2024-03-09,3,5001,1,2.00,Std,53910000
1006,1,2024-03-11,3,5001,1,2.00,Std,53910000
1007,1,2024-03-20,1,7001,1,8.00,Std,53910000
1008,1,2024-03-10,3,8998,1,3.00,Std,53910000
1008,2,2024-03-10,3,8999,1,4.00,Std,53910000
1009,1,2024-03-10,1,9001,4,20.00,Std,53910000
1010,1,2024-03-10,1,9999,1,5.00,Std,53910000
1011,1,2024-03-10,2,1201,1,2.75,Std,41110000
1012,1,2024-03-10,2,1301,1,1.25,Std,53910000
1012,2,2024-03-10,2,1301,1,1.25,Std,53910000
"""

COLUMNS = ("order_id,txn_id,store,city,date_diff,is_tender,order_line_count,matched_count,match_ratio,"
           "pos_line_count,substituted_count,line_ratio,order_qty,pos_qty,qty_diff,order_sales,pos_sales")

EXPECTED_DEFAULT = """1,1001,1,A,0,1,2,2,1,1,0,2,5,2.5,2.5,7.5,3.75
2,1003,1,A,1,1,1,1,1,1,0,1,1,1,0,4,4
3,1004,3,B,0,1,1,1,1,1,0,1,1,1,0,9.99,9.99
4,1005,3,B,-1,1,1,1,1,1,0,1,1,1,0,2,2
4,1006,3,B,1,1,1,1,1,1,0,1,1,1,0,2,2
8,1009,1,A,0,1,1,1,1,1,0,1,1,4,3,5,20
9,1011,2,A,0,0,1,1,1,1,0,1,1,1,0,2.75,2.75
10,1012,2,A,0,1,2,4,2,2,0,1,2,2,0,2.5,2.5
"""

EXPECTED_CORRECTED = """1,1001,1,A,0,1,2,2,1,2,0,1,5,5,0,7.5,7.5
2,1003,1,A,1,1,1,1,1,1,0,1,1,1,0,4,4
3,1004,3,B,0,1,1,1,1,1,0,1,1,1,0,9.99,9.99
4,1005,3,B,-1,1,1,1,1,1,0,1,1,1,0,2,2
4,1006,3,B,1,1,1,1,1,1,0,1,1,1,0,2,2
6,1007,1,A,0,1,1,1,1,1,0,1,1,1,0,8,8
7,1008,3,B,0,1,2,2,1,2,1,1,2,2,0,7,7
8,1010,1,A,0,1,1,1,1,1,0,1,1,1,0,5,5
9,1011,2,A,0,0,1,1,1,1,0,1,1,1,0,2.75,2.75
10,1012,2,A,0,1,2,4,2,2,0,1,2,2,0,2.5,2.5
"""


def frame(spark, text):
    rows = list(csv.DictReader(io.StringIO(text)))
    cols = list(rows[0].keys())
    data = [tuple(None if r[c] == "" else r[c] for c in cols) for r in rows]
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in cols))


def inputs(spark):
    return (frame(spark, ORDER_LINES), frame(spark, POS_LINES), frame(spark, STORES), frame(spark, PRODUCTS))


def expected_rows(text):
    out = []
    for line in text.strip().splitlines():
        v = line.split(",")
        out.append((int(v[0]), int(v[1]), int(v[2]), v[3], int(v[4]), *[float(x) for x in v[5:]]))
    return sorted(out)


def result_rows(df):
    cols = COLUMNS.split(",")
    return sorted(
        tuple(r[c] if c in ("order_id", "txn_id", "store", "city", "date_diff") else float(r[c]) for c in cols)
        for r in df.collect()
    )


@pytest.mark.parametrize("options,expected", [(DEFAULT, EXPECTED_DEFAULT), (CORRECTED, EXPECTED_CORRECTED)])
def test_fixture_results(spark, options, expected):
    m = run_matching(*inputs(spark), options=options)
    assert result_rows(m.result) == expected_rows(expected)


def test_fixture_preparation_counts(spark):
    m = run_matching(*inputs(spark))
    assert m.stages.orders.count() == 13
    assert m.stages.pos.count() == 15
    c = run_matching(*inputs(spark), options=CORRECTED)
    assert c.stages.pos.count() == 16


def test_missing_required_column_is_rejected(spark):
    orders, pos, stores, products = inputs(spark)
    with pytest.raises(MissingColumnsError):
        run_matching(orders.drop("upc_raw"), pos, stores, products)
    with pytest.raises(MissingColumnsError):
        run_matching(orders, pos.drop("account"), stores, products)
