"""Jobs: each reads a folder of tables, runs one report or workflow step, and returns
its result as a DataFrame. Jobs that maintain a table write it (to ``target``, or to a
fresh folder under the shared checkpoint folder) and return what they read back."""
