"""Register gold tables in the Spark catalog for SQL users and keep their locations in sync."""

from tierflow.lake import Lake
from tierflow.marts.measures import ROLE_FILTERS
from tierflow.marts.tables import GOLD_TABLES, GoldTable
from tierflow.marts.views import VIEWS, role_view
from tierflow.sources.filesystem import FileSystem, StateFile
from tierflow.sources.table import NULL_PARTITION, Partition, Table

# Table property that stores the root directory of a registered table.
_TABLE_ROOT_PROPERTY = "tierflow.home"


def publish_catalog(
    lake: Lake, database: str = "gold", roles: bool = True
) -> dict[str, str]:
    """Register the gold tables, their views and one view per role in the catalog.

    The tables are external, so DDL never modifies data. Every subsequent gold load and recovery
    updates their locations. Returns a mapping of relation name to relation type.
    """
    if not database.isidentifier():
        raise ValueError(f"a database name must be an identifier, not {database!r}")
    spark = lake.spark
    views = VIEWS | dict(map(role_view, ROLE_FILTERS if roles else ()))
    relation_types = {table.name: "table" for table in GOLD_TABLES} | dict.fromkeys(
        views, "view"
    )
    qualified_names = {name: f"`{database}`.{name}" for name in relation_types}
    for table in GOLD_TABLES:
        if not lake.gold(table).exists():
            raise FileNotFoundError(f"there is no table at {lake.gold(table).path}")
        name = qualified_names[table.name]
        if (
            spark.catalog.tableExists(name)
            and spark.catalog.getTable(name).tableType == "MANAGED"
        ):
            raise ValueError(
                f"{name} is a managed table, and replacing it would delete its data"
            )

    database_path = FileSystem(spark, lake.path("gold")).absolute(
        lake.path("gold", "_catalog")
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_quote_sql_string(database_path)}"
    )
    for table in GOLD_TABLES:
        if not _is_registered(lake, table, database):
            _create_external_table(lake, table, qualified_names[table.name])
        _sync_table_locations(lake.gold(table), database, table.name)
    for name, query in views.items():
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {qualified_names[name]} AS {query.format(**qualified_names)}"
        )
        # Unlike CREATE OR REPLACE, ALTER VIEW keeps the view available throughout the update.
        spark.sql(
            f"ALTER VIEW {qualified_names[name]} AS {query.format(**qualified_names)}"
        )
    databases_file = _get_databases_metadata(lake)
    databases_file.write(sorted({database, *(databases_file.read() or ())}))
    return relation_types


def sync_catalog_locations(lake: Lake) -> None:
    """Update the lake's registered tables to their current locations in every database."""
    for database in _get_databases_metadata(lake).read() or ():
        for table in GOLD_TABLES:
            if _is_registered(lake, table, database):
                _sync_table_locations(lake.gold(table), database, table.name)


def _is_registered(lake: Lake, table_def: GoldTable, database: str) -> bool:
    """Return whether the catalog entry points to this lake's table and has the current schema."""
    name = f"`{database}`.{table_def.name}"
    table = lake.gold(table_def)
    if not lake.spark.catalog.tableExists(name):
        return False
    root_uri = dict(lake.spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(
        _TABLE_ROOT_PROPERTY
    )
    return (
        root_uri == table.files.uri(table.path)
        and lake.spark.table(name).schema == table_def.schema
    )


def _create_external_table(lake: Lake, table_def: GoldTable, name: str) -> None:
    table = lake.gold(table_def)
    partition_clause = (
        f"PARTITIONED BY ({', '.join(table.partition_by)})"
        if table.partition_by
        else ""
    )
    lake.spark.sql(f"DROP TABLE IF EXISTS {name}")
    lake.spark.sql(
        f"CREATE TABLE {name} ({table_def.columns}) USING parquet {partition_clause} LOCATION {_get_table_location(table)}"
        f" TBLPROPERTIES ('{_TABLE_ROOT_PROPERTY}' = {_quote_sql_string(table.files.uri(table.path))})"
    )


def _sync_table_locations(table: Table, database: str, name: str) -> None:
    """Update only the locations that changed. Each partition switches atomically for readers."""
    spark = table.spark
    alter_table = f"ALTER TABLE `{database}`.{name}"
    if not table.partition_by:
        spark.sql(f"{alter_table} SET LOCATION {_get_table_location(table)}")
        return

    def format_partition_spec(partition: Partition) -> str:
        values = (_quote_sql_string(value or NULL_PARTITION) for value in partition)
        return (
            f"PARTITION ({', '.join(map(' = '.join, zip(table.partition_by, values)))})"
        )

    registered_dirs = _get_partition_write_dirs(table, database, name)
    current_paths = table.locations()
    location_clauses = {
        key: f"LOCATION {_quote_sql_string(table.files.absolute(path))}"
        for key, path in current_paths.items()
    }
    if add_clauses := [
        f"{format_partition_spec(key)} {location_clauses[key]}"
        for key in current_paths.keys() - registered_dirs.keys()
    ]:
        spark.sql(f"{alter_table} ADD {' '.join(add_clauses)}")
    for key in current_paths.keys() & registered_dirs.keys():
        if f"/{registered_dirs[key]}/" not in current_paths[key]:
            spark.sql(
                f"{alter_table} {format_partition_spec(key)} SET {location_clauses[key]}"
            )
    if stale_partitions := registered_dirs.keys() - current_paths.keys():
        spark.sql(
            f"{alter_table} DROP {', '.join(map(format_partition_spec, stale_partitions))}"
        )


def _get_partition_write_dirs(
    table: Table, database: str, name: str
) -> dict[Partition, str]:
    """Return the write directory of each registered partition. SQL exposes only one at a time."""
    catalog = table.spark._jsparkSession.sharedState().externalCatalog()
    partitions = catalog.listPartitions(
        database.lower(), name, table.spark._jvm.scala.Option.empty()
    )
    write_dirs = {}
    partition_iter = partitions.iterator()
    while partition_iter.hasNext():
        partition = partition_iter.next()
        values = map(partition.spec().apply, table.partition_by)
        key = tuple(None if value == NULL_PARTITION else value for value in values)
        write_dirs[key] = partition.location().getPath().split("/")[-len(key) - 1]
    return write_dirs


def _get_table_location(table: Table) -> str:
    """Return the SQL-quoted data directory of an unpartitioned table, else an empty directory."""
    if not (root := table.locations().get(())):
        table.files.make_folder(root := f"{table.data_path}/empty")
    return _quote_sql_string(table.files.absolute(root))


def _get_databases_metadata(lake: Lake) -> StateFile:
    return lake.note("gold", "_catalog", "databases.json")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
