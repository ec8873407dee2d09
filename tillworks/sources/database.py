"""Read tables from a relational database over JDBC.

Credentials are read only from environment variables. The database's JDBC driver must be on Spark's
classpath.
"""

import os
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillworks.errors import SPARK_EXCEPTIONS, SourceError, summarize_error
from tillworks.session import java_class
from tillworks.sources.schemas import FILE_ROW, ORDERS, Table, get_column_aliases

CREDENTIAL_ENV_VARS = {"user": "TILLWORKS_DB_USER", "password": "TILLWORKS_DB_PASSWORD"}
_FETCH_SIZE = "10000"
_CREDENTIALS_IN_URL = re.compile(
    r"[?&;:(,](user(name)?|password|pwd)=|//[^/]*@|:[^:/@]+/[^/@]+@", re.IGNORECASE
)


def is_database(source: str) -> bool:
    return source.startswith("jdbc:")


def redact_credentials(message: str) -> str:
    """Mask the username and password in `message` so that it is safe to report."""
    for secret in sorted(_get_credentials().values(), key=len, reverse=True):
        message = message.replace(secret, "***")
    return message


def _get_credentials() -> dict[str, str]:
    return {
        option: os.environ[env_var]
        for option, env_var in CREDENTIAL_ENV_VARS.items()
        if os.environ.get(env_var)
    }


@dataclass(frozen=True)
class Database:
    """A reader for the tables at a JDBC `url`, in `schema` or the user's default schema.

    Reads are range-partitioned on `split_column` across `connections` (one per core by default). The partition
    column defaults to the row number or the first date column. If neither exists, a single connection is used.
    """

    spark: SparkSession
    url: str
    schema: str | None = None
    split_column: str | None = None
    connections: int | None = None

    def __post_init__(self) -> None:
        if _CREDENTIALS_IN_URL.search(self.url):
            raise SourceError(
                f"Give credentials in {' and '.join(CREDENTIAL_ENV_VARS.values())}, not in the URL."
            )
        if self.schema is not None and not re.fullmatch(r"\w+", self.schema):
            raise SourceError(
                "A schema's name consists of letters, digits and underscores."
            )

    def read(self, table: Table) -> DataFrame:
        """Read a table with its source column names and types."""
        table_name, df = self._open(table)
        candidate_columns = [
            name
            for name in df.columns
            if name.lower() == (self.split_column or FILE_ROW).lower()
        ]
        if self.split_column and not candidate_columns:
            raise SourceError(
                f"{table_name} has no column {self.split_column} to split by."
            )
        candidate_columns += [name for name, dtype in df.dtypes if dtype == "date"]
        if not candidate_columns:
            return df
        # Compute the bounds in the database; Spark would fetch the whole column over a single connection.
        column = self._quoted(candidate_columns[0])
        lower, upper = self._query(
            f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {table_name}"
        ).first()
        if lower is None:
            return df
        return self.spark.read.options(
            partitionColumn=candidate_columns[0],
            lowerBound=str(lower),
            upperBound=str(upper),
            numPartitions=self.connections
            or self.spark.sparkContext.defaultParallelism,
        ).jdbc(self.url, table_name, properties=_jdbc_properties())

    def count(self, table: Table) -> int:
        """Return a table's row count, computed in the database."""
        return int(
            self._query(
                f"SELECT COUNT(*) AS row_total FROM {self._open(table)[0]}"
            ).first()[0]
        )

    def customer_rollup(self) -> DataFrame:
        """Push down the five per-customer aggregates to avoid fetching sales. Results use the database's arithmetic."""
        table_name, df = self._open(ORDERS)
        quoted_columns = {name.lower(): self._quoted(name) for name in df.columns}

        def resolve_column(name: str) -> str:
            match = next(
                (
                    quoted_columns[alias]
                    for alias in get_column_aliases(name)
                    if alias in quoted_columns
                ),
                None,
            )
            if match is None:
                raise SourceError(f"{table_name} lacks the column {name}.")
            return match

        customer, amount, quantity, rating = map(
            resolve_column, ("customer_id", "total_amount", "quantity", "rating")
        )
        measures = {
            "customer_id": (customer, "string"),
            "txn_count": ("COUNT(*)", "bigint"),
            "revenue_total": (f"SUM({amount})", "double"),
            "revenue_mean": (f"AVG({amount} * 1E0)", "double"),
            "quantity_total": (f"SUM({quantity})", "bigint"),
            "rating_mean": (f"AVG({rating} * 1E0)", "double"),
        }
        select_list = ", ".join(
            f"{expr} AS {name}" for name, (expr, _) in measures.items()
        )
        rollup = self._query(
            f"SELECT {select_list} FROM {table_name} GROUP BY {customer}"
        ).toDF(*measures)
        return rollup.select(
            *(col(name).cast(dtype) for name, (_, dtype) in measures.items())
        )

    def _quoted(self, identifier: str) -> str:
        return (
            java_class(self.spark, "org.apache.spark.sql.jdbc.JdbcDialects")
            .get(self.url)
            .quoteIdentifier(identifier)
        )

    def _query(self, statement: str) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, f"({statement}) answer", properties=_jdbc_properties()
        )

    def _open(self, table: Table) -> tuple[str, DataFrame]:
        errors = []
        for name in table.names:
            name = f"{self.schema}.{name}" if self.schema else name
            try:
                return name, self.spark.read.jdbc(
                    self.url, name, properties=_jdbc_properties()
                )
            except SPARK_EXCEPTIONS as error:
                errors.append(summarize_error(error))
        raise SourceError(
            redact_credentials(
                f"Cannot read {table.name} from the database: {'; '.join(errors)}"
            )
        )


def _jdbc_properties() -> dict[str, str]:
    return {**_get_credentials(), "fetchsize": _FETCH_SIZE}
