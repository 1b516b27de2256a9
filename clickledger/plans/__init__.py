"""User-facing jobs and reports, each a function of `(spark, data_dir, **options)`.

A plan reads its tables from the data directory, applies operators and returns a DataFrame. Plans
that write tables take an `output` directory, by default a new one under `spark.checkpoint.dir`,
and return the data read back from it. Every public function in this package is also a command of
`python -m clickledger run`.
"""
