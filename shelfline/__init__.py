"""shelfline: a grocery-retail warehouse built from Spark DataFrame operators.

Raw sales, customer, product, inventory, supply-order, clickstream and campaign
tables are cleaned (staging), modelled as a star schema (dimensions and facts),
checked (data-quality assertions), versioned (type-2 history) and summarised
(marts and analyses).  Every operator is a function from DataFrames to a
DataFrame built on Spark's own expressions; every date-dependent result takes an
explicit ``RunConfig`` so that reruns are repeatable.
"""

from shelfline.config import RunConfig

__all__ = ["RunConfig"]
