"""Revenue-data jobs for a passenger-rail operator, written as Spark DataFrame plans.

The package lands raw ticket-sales, refund, occupancy, middleware and payment-gateway
report rows into cleaned keyed tables, keeps daily marts, serves dashboard figures and
reconciles tickets, middleware and gateways on a shared transaction reference.

Layout:
  functions/  Column expressions: text cleaning and lenient date/number parsers.
  sources/    Readers of landed rows: report tables, middleware log lines, sheet heads.
  operators/  Reusable plan pieces: keyed fold (upsert), marts, partitioned writes.
  plans/      The jobs and report queries built from the pieces above.
  streaming/  Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
