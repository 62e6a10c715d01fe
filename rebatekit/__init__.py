"""Rebate billing on Spark.

Pharmacies buy from wholesalers; the lines they receive are stored in a delivery
ledger. Customers enrol in target, tier and per-product (ad-hoc) fee schemes,
stores roll up to buying groups, and the billing company invoices the fees.
This package turns those tables into fee totals, invoices, cleaned uploads,
browse and search results, master-data changes and fund-request approvals, all
as DataFrame and Structured Streaming jobs.

Subpackages:

* ``functions`` - column expressions shared by the jobs (name matching, money,
  spreadsheet cell conversion).
* ``sources`` - table schemas, readers, writers, sheet assembly, archives.
* ``operators`` - DataFrame-to-DataFrame operators, one per business step.
* ``plans`` - whole jobs that read a folder of tables and return a result.
* ``streaming`` - the streaming forms of the fee, upload and approval jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
