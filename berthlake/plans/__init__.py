"""Jobs over the lake and the ready-to-run reports over a table folder."""
