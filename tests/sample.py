"""The 18-invoice sample and its six-row tier lookup, as test frames."""

from decimal import Decimal

INVOICE_SCHEMA = (
    "invoice_id bigint, legal_entity string, counter_party string, rating int, "
    "status string, value decimal(18,2)"
)
TIER_SCHEMA = "counter_party string, tier int"

SAMPLE_INVOICES = [
    (1, "L1", "C1", 1, "ARAP", 10), (2, "L2", "C2", 2, "ARAP", 20), (3, "L3", "C3", 4, "ACCR", 30),
    (4, "L1", "C4", 6, "ARAP", 40), (5, "L2", "C5", 4, "ACCR", 50), (6, "L3", "C6", 6, "ACCR", 60),
    (7, "L1", "C1", 2, "ARAP", 10), (8, "L2", "C2", 3, "ACCR", 40), (9, "L3", "C3", 3, "ACCR", 80),
    (10, "L1", "C4", 5, "ACCR", 100), (11, "L2", "C5", 6, "ARAP", 1000), (12, "L3", "C6", 4, "ARAP", 80),
    (13, "L1", "C1", 3, "ARAP", 20), (14, "L2", "C3", 2, "ACCR", 52), (15, "L3", "C3", 4, "ACCR", 35),
    (16, "L1", "C3", 6, "ARAP", 5), (17, "L2", "C5", 3, "ACCR", 65), (18, "L3", "C6", 5, "ARAP", 65),
]
SAMPLE_TIERS = [("C1", 1), ("C2", 2), ("C3", 3), ("C4", 4), ("C5", 5), ("C6", 6)]

# Expected full report: gid, entity, counterparty, tier, max rating, ARAP sum, ACCR sum.
EXPECTED_REPORT = """
0,L1,C1,1,3,40,0
0,L1,C3,3,6,5,0
0,L1,C4,4,6,40,100
0,L2,C2,2,3,20,40
0,L2,C3,3,2,0,52
0,L2,C5,5,6,1000,115
0,L3,C3,3,4,0,145
0,L3,C6,6,6,145,60
3,L1,Total,Total,6,85,100
3,L2,Total,Total,6,1020,207
3,L3,Total,Total,6,145,205
5,Total,C1,Total,3,40,0
5,Total,C2,Total,3,20,40
5,Total,C3,Total,6,5,197
5,Total,C4,Total,6,40,100
5,Total,C5,Total,6,1000,115
5,Total,C6,Total,6,145,60
6,Total,Total,1,3,40,0
6,Total,Total,2,3,20,40
6,Total,Total,3,6,5,197
6,Total,Total,4,6,40,100
6,Total,Total,5,6,1000,115
6,Total,Total,6,6,145,60
1,L1,C1,Total,3,40,0
1,L1,C3,Total,6,5,0
1,L1,C4,Total,6,40,100
1,L2,C2,Total,3,20,40
1,L2,C3,Total,2,0,52
1,L2,C5,Total,6,1000,115
1,L3,C3,Total,4,0,145
1,L3,C6,Total,6,145,60
2,L1,Total,1,3,40,0
2,L1,Total,3,6,5,0
2,L1,Total,4,6,40,100
2,L2,Total,2,3,20,40
2,L2,Total,3,2,0,52
2,L2,Total,5,6,1000,115
2,L3,Total,3,4,0,145
2,L3,Total,6,6,145,60
7,Total,Total,Total,6,1250,512
"""


def expected_rows():
    rows = []
    for line in EXPECTED_REPORT.strip().splitlines():
        gid, e, c, t, m, a, b = line.split(",")
        rows.append((int(gid), e, c, t, int(m), Decimal(a), Decimal(b)))
    return rows


def invoices_df(spark, rows=SAMPLE_INVOICES):
    return spark.createDataFrame(
        [(*r[:5], None if r[5] is None else Decimal(str(r[5]))) for r in rows], INVOICE_SCHEMA
    )


def tiers_df(spark, rows=SAMPLE_TIERS):
    return spark.createDataFrame(rows, TIER_SCHEMA)
