from shelflife.llm.parts import number_of_parts


def test_a_small_corpus_is_not_cut_into_crumbs(spark, documents):
    docs, setting = documents(*["some words " * 100] * 20), "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "200")
    try:
        assert number_of_parts(docs) == 1
    finally:
        spark.conf.set(setting, before)
