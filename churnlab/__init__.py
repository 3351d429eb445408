"""churnlab: customer-retention analytics as Spark jobs.

The package turns a subscriber snapshot and a campaign-contact history into
survival labels, lifetime-value and uplift evaluations, and budgeted contact
lists.  Every operator takes and returns Spark DataFrames; nothing that grows
with the data is collected to the driver.

Sub-packages:

* ``sources``   - table readers with declared schemas, cleaning of repeated rows,
                  writers for tables and JSON reports.
* ``functions`` - column expressions shared by operators (seeded hashing, rank
                  bins, statistical helpers).
* ``operators`` - DataFrame -> DataFrame operators: preparation, survival metrics,
                  Cox and forest models, value, uplift evaluation, allocation.
* ``plans``     - jobs that compose operators over a folder of tables.
* ``streaming`` - Structured Streaming jobs over the contact feed.
"""

__version__ = "0.1.0"
