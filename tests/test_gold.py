from ordermart.operators.facts import  fact_profitability, fact_sales
from ordermart.plans import gold


def test_published_tables_read_back(spark, small_dir):
    got = gold.publish_fact_profitability(spark, small_dir)
    store = gold.default_store(spark)
    assert store.read("fact_profitability").count() == got.count()
    assert store.read("fact_sales").count() >= gold.cleaned_lines(spark, small_dir).count()
