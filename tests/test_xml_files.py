"""Orders read from ranges of a file equal those of the same file read as one document."""

import tempfile

import pytest
from pyspark.sql import functions as F
from fanforge.sources import xml_files

# Made-up orders with markup that holds ">" and tags that are none.
ORDERS = """<?xml version="1.0"?> <!-- <orders> > <order> -->
<orders note='a > "b"'>
<order><order_id> L1 </order_id><items>3</items><items>4</items></order>
<!-- > <order><order_id>C1</order_id></order> - > --><order kind="x>'y" other='/order>'><order_id>L2 > 1</order_id><channel/></order>
<group><order><order_id>N1</order_id></order><order/></group> <orderly><order_id>N2</order_id></orderly>
<![CDATA[ <order> ]] > ]]><order/><order
 ><order_id><![CDATA[<L3>]]>&amp;é</order_id><?skip > ?><order><order_id>N3</order_id></order><items>5</items></order>
</orders>
<!-- end > -->"""


def write(text):
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/orders.xml"
    with open(path, "w", encoding="utf-8") as file:
        file.write(text)
    return path


@pytest.fixture
def small_ranges(spark):
    def use(size):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    yield use
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_scans_from_the_right_state_agree_with_one_scan():
    """Wherever a document is cut in two, the second part ends as the whole does."""
    records = ORDERS.split(">")
    whole = xml_files.Scan()
    for record in records:
        whole.read(record)
    for cut in range(len(records)):
        first = xml_files.Scan()
        for record in records[:cut]:
            first.read(record)
        state, depth, orders, _ = xml_files.scan_from_every_state(records[cut:])[first.state]
        assert (state, first.depth + depth) == (whole.state, whole.depth)
        assert first.orders[1] + orders[1 - first.depth] == whole.orders[1]


def test_a_cut_off_file_fails(spark):
    with pytest.raises(ValueError, match="not a whole XML document"):
        xml_files.read_order_files(spark, write(ORDERS[:-60]))
    with pytest.raises(Exception, match="malformed order"):
        xml_files.read_order_files(spark, write("<orders><order><a></b></order></orders>")).select(F.count("order_id")).collect()
