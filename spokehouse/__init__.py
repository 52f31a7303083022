"""A bronze, silver and gold warehouse for a retailer's CRM and ERP change feeds, on Spark."""

__version__ = "0.1.0"
