"""What the finished plan of a query did, by Spark's own counters."""


def counted(df, metric):
    """The values of a metric at every node of df's plan, after running it."""
    df.collect()
    found, todo = [], [df._jdf.queryExecution().executedPlan()]
    while todo:
        node = todo.pop()
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            todo.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            todo.append(node.plan())
        else:
            value = node.metrics().get(metric)
            found += [value.get().value()] if value.isDefined() else []
            todo += [node.children().apply(i) for i in range(node.children().size())]
    return found
