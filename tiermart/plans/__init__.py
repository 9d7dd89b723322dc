"""The order-system models built from the operators: table specs and rules,
the star schema, the sales metric model and its reports, customer master
data and the order-price regressor."""
