"""Cold-chain logger reconciliation on Spark.

Matches the temperature loggers shipped with each order against an order
registry, finds those delivered but not yet registered, measures how many
registrations met their deadline, and builds the report tables and
dashboard records, all as DataFrame jobs.
"""
