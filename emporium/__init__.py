"""emporium: Spark jobs for online-marketplace order data.

Raw exports of orders, items, payments, reviews, customers, sellers, products,
locations and category names go through bronze, silver and gold layers: typed
and cleaned from declared table rules, checked for quality, joined into themed
marts, and summarised into revenue, logistics and satisfaction indicators.

Every transformation is a function from DataFrames to a lazy DataFrame built
from Spark's own expressions, so Catalyst plans the whole chain and nothing
passes through the Python driver.
"""

__version__ = "0.1.0"
