"""cellsight: Spark jobs for a mobile operator's location, churn, prospect and review data.

The package is organised by role:

* ``sources``   - fixed-schema readers, parsers with quarantines, and writers.
* ``functions`` - column expressions (periods, numeric text, review text, hashing).
* ``operators`` - reusable DataFrame operators (exact order statistics, 1-D density
  clustering, grid range join, binning, scaling, ranking, metrics, models).
* ``plans``     - the queries and monthly jobs built from the operators.
* ``streaming`` - the master-box update fed by a stream of position months.

Every operator takes and returns DataFrames; nothing is collected to the driver
except one-row scalars and model coefficients.
"""

__version__ = "0.1.0"
