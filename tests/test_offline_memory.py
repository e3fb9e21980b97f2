"""Test that the offline job limits how much file content its Python workers hold in memory."""

from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import functions as F
from pyspark.sql.functions import ArrowUDFType, arrow_udf

from prosemill.plans.end_to_end import scrape_to_training_text_offline
from tests.support import make_file_df, make_pdf, watch_batches


def test_files_are_written_and_read_in_bounded_batches(spark, output, monkeypatch):
    read_sizes = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))
    original_arrow_udf = arrow_udf

    def spy_arrow_udf(func, data_type):
        def record_batch_sizes(batches):
            for contents in func(batches):
                read_sizes.add([contents.nbytes])
                yield contents

        return original_arrow_udf(
            record_batch_sizes, data_type, ArrowUDFType.SCALAR_ITER
        )

    monkeypatch.setattr(F, "arrow_udf", spy_arrow_udf)
    files_df = make_file_df(
        spark, {f"{i}.pdf": make_pdf("x" * 500_000) for i in range(36)}
    )
    with watch_batches(files_df) as write_sizes:
        scrape_to_training_text_offline(spark, files_df.coalesce(1), output)
    for batch_sizes in (write_sizes.value, read_sizes.value):
        assert sum(batch_sizes) > 36 * 500_000 and max(batch_sizes) < 4_000_000
