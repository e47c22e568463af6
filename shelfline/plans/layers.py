"""Lazily assembled warehouse layers over one folder of raw tables."""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfline.config import RunConfig, session_config
from shelfline.operators import dimensions as D
from shelfline.operators import facts as FT
from shelfline.operators import staging as S
from shelfline.session import prepare, shared_dir
from shelfline.sources.readers import scan_source

# Version of the stored layout (tables, histories, stream state).  A change that makes
# earlier stored output unreadable bumps it, so new runs start from a clean folder.
LAYOUT_VERSION = 2
# Session setting that names the environment of jobs that aren't given one.
NAMESPACE_SETTING = "spark.shelfline.namespace"

RAW_TABLES = (
    "sales_transactions",
    "customers",
    "products",
    "stores",
    "inventory_levels",
    "supply_orders",
    "web_events",
    "marketing_campaigns",
)


class Layers:
    """Staging, dimension and fact DataFrames over the raw tables under ``root``.

    Nothing runs until an action: each property is a lazy plan that Catalyst
    optimises together with whatever reads it.
    """

    def __init__(self, spark: SparkSession, root: str, cfg: RunConfig | None = None, environment: str | None = None):
        self.spark = prepare(spark)
        self.root = root.rstrip("/")
        self.cfg = cfg or session_config(spark)
        self.environment = environment or self.spark.conf.get(NAMESPACE_SETTING, "prod")

    def raw(self, name: str) -> DataFrame:
        return scan_source(self.spark, self.root, name)

    def raw_tables(self) -> dict[str, DataFrame]:
        return {name: self.raw(name) for name in RAW_TABLES}

    @property
    def output_root(self) -> str:
        """Where jobs over this input write: a folder of the shared directory
        named after the environment and the input folder, so neither trial runs and
        production nor different inputs ever mix.  Each layer of tables has a folder in it."""
        tag = hashlib.sha1(self.root.encode()).hexdigest()[:12]
        return f"{shared_dir(self.spark)}/shelfline/v{LAYOUT_VERSION}/{self.environment}/{tag}"

    # staging
    @cached_property
    def stg_sales(self) -> DataFrame:
        return S.stage_sales(self.raw("sales_transactions"), self.cfg)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return S.stage_customers(self.raw("customers"), self.cfg)

    @cached_property
    def stg_products(self) -> DataFrame:
        return S.stage_products(self.raw("products"), self.cfg)

    @cached_property
    def stg_inventory(self) -> DataFrame:
        return S.stage_inventory(self.raw("inventory_levels"), self.cfg)

    @cached_property
    def stg_supply_orders(self) -> DataFrame:
        return S.stage_supply_orders(self.raw("supply_orders"), self.cfg)

    @cached_property
    def stg_web_events(self) -> DataFrame:
        return S.stage_web_events(self.raw("web_events"), self.cfg)

    @cached_property
    def stg_campaigns(self) -> DataFrame:
        return S.stage_campaigns(self.raw("marketing_campaigns"), self.cfg)

    def staging_views(self) -> dict[str, DataFrame]:
        return {
            "stg_sales_transactions": self.stg_sales,
            "stg_customers": self.stg_customers,
            "stg_products": self.stg_products,
            "stg_inventory_levels": self.stg_inventory,
            "stg_supply_orders": self.stg_supply_orders,
            "stg_web_events": self.stg_web_events,
            "stg_marketing_campaigns": self.stg_campaigns,
        }

    # dimensions
    @cached_property
    def dim_customers(self) -> DataFrame:
        return D.dim_customers(self.stg_customers, self.cfg)

    @cached_property
    def dim_products(self) -> DataFrame:
        return D.dim_products(self.stg_products)

    @cached_property
    def dim_stores(self) -> DataFrame:
        return D.dim_stores(self.raw("stores"))

    @cached_property
    def dim_date(self) -> DataFrame:
        return D.dim_date(self.spark, self.cfg)

    # facts
    @cached_property
    def fct_sales(self) -> DataFrame:
        return FT.fact_sales(self.stg_sales, self.dim_customers, self.dim_products)

    @cached_property
    def packed_sales(self) -> DataFrame:
        """What the sales fact is made of, for writing it: see ``facts.unpack_sales``."""
        sales = S.valid_sales(self.raw("sales_transactions").where(S.in_period(self.cfg)))
        return FT.pack_sales(FT.sales_with_keys(sales, self.dim_customers, self.dim_products))

    @cached_property
    def fct_inventory(self) -> DataFrame:
        return FT.fact_inventory(self.stg_inventory, self.dim_products)

    @cached_property
    def fct_web_events(self) -> DataFrame:
        return FT.unpack_web_events(self.packed_web_events)

    @cached_property
    def packed_web_events(self) -> DataFrame:
        """What the web events fact is made of, for writing it: see ``facts.unpack_web_events``."""
        return FT.pack_web_events(self.raw("web_events"), self.dim_customers, self.dim_products)
