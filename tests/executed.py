"""What Spark measured while it ran a query."""


def nodes(plan):
    """The steps of an executed plan. Adaptive plans keep theirs inside."""
    yield plan
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        yield from nodes(plan.executedPlan())
    elif kind.endswith("QueryStageExec"):
        yield from nodes(plan.plan())
    children = plan.children().iterator()
    while children.hasNext():
        yield from nodes(children.next())


def measured(plan, name):
    metrics = plan.metrics()
    return metrics.apply(name).value() if metrics.contains(name) else None


def rows_shuffled(frame):
    """Rows that went through each shuffle of a frame that was collected."""
    found = (measured(node, "shuffleRecordsWritten") for node in nodes(frame._jdf.queryExecution().executedPlan()))
    return [n for n in found if n is not None]


def rows_sorted(frame):
    """Rows that each sort of a collected frame read, where the step before counts them."""
    sorts = [node for node in nodes(frame._jdf.queryExecution().executedPlan()) if node.nodeName() == "Sort"]
    found = (next((n for step in list(nodes(sort))[1:] if (n := measured(step, "numOutputRows")) is not None), None) for sort in sorts)
    return [n for n in found if n is not None]
