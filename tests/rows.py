"""Small input tables built by the tests, with the declared schemas; columns
a test does not give are NULL."""

from haulpath.sources.schemas import SCHEMAS


def table(spark, name, rows):
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


class Tables:
    """Stands in for `FreightTables`: given tables by name, empty otherwise."""

    def __init__(self, spark, **given):
        self._spark = spark
        self._given = {k: table(spark, k, v) for k, v in given.items()}

    def __getattr__(self, name):
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._given:
            self._given[name] = table(self._spark, name, [])
        return self._given[name]
