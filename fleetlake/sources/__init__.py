"""Where rows come from and go to: landed tables, topics and the table catalog."""
