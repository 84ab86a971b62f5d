"""Table-level jobs. Each public function takes a session and the folder holding the
input tables (see :class:`skillgauge.sources.TableFolder`) and returns a DataFrame;
jobs that write lake tables do so below the shared folder named by
``spark.checkpoint.dir`` and return the table as read back."""
